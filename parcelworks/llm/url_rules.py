"""URL allowlist and blocklist filtering by host and path, using only built-in DataFrame functions.

Each distinct URL is exploded into the candidate expressions that a rule could match: a host suffix
followed by a path prefix. Candidates are equi-joined to the rules on a prefix of their SHA-256
digests, so a rule list of any size takes a single join. Matches are verified on the full digest.
"""

import sys
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelworks.llm.texts import lower_ascii
from parcelworks.workspace import SETTINGS, stored

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"

URL_RULES = (
    (ALLOW, "com", "/"),
    (BLOCK, "example.com", "/en/"),
    (ALLOW, "www.example.com", "/en/"),
    (BLOCK, "net", "/es/"),
    (BLOCK, "net", "/fr/"),
)


def create_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Create a small DataFrame of ``(verdict, host, path)`` rules. Read large lists from files."""
    rows = F.array(*(F.struct(*map(F.lit, rule)) for rule in rules))
    typed_rows = rows.cast("array<struct<verdict: string, host: string, path: string>>")
    return spark.range(0, 1, 1, 1).select(F.inline(typed_rows))


def _parse_host_and_path(url: Column) -> tuple[Column, Column]:
    host, path = (
        F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_AND_PATH_PATTERN, i)
        for i in (1, 2)
    )
    return lower_ascii(host).alias("host"), path.alias("path")


def _digest(host: Column, path: Column) -> Column:
    # Hosts and paths never contain a question mark, so it is an unambiguous delimiter.
    return F.sha2(F.concat(host, F.lit("?"), path), 256)


def _hash_prefix(digest: Column, prefix_bytes: int) -> Column:
    return (
        F.conv(F.substring(digest, 1, 2 * prefix_bytes), 16, 10)
        .cast("long")
        .alias("prefix")
    )


def _find_best_matching_rules(
    urls: DataFrame, rules: DataFrame, prefix_bytes: int
) -> DataFrame:
    """Return ``host, path, rule, verdict`` for each distinct host and path that matches a rule."""
    if not 1 <= prefix_bytes <= 7:
        raise ValueError("prefix_bytes must be between 1 and 7")
    host, path = F.col("host"), F.col("path")
    rules = rules.select("verdict", lower_ascii(host).alias("host"), "path")
    rules = rules.fillna("", "path").dropna()
    host_depth = F.size(F.split(host, r"\."))
    # Safe to collect: a rule list of n bytes has fewer than 2 * sqrt(n) distinct depths or lengths.
    depths, lengths, invalid_verdict = rules.agg(
        F.collect_set(host_depth),
        F.collect_set(F.length(path)),
        F.max(F.when(~F.col("verdict").isin(ALLOW, BLOCK), F.col("verdict"))),
    ).first()
    if invalid_verdict is not None:
        raise ValueError(
            f"a rule's verdict must be {ALLOW} or {BLOCK}, not {invalid_verdict!r}"
        )

    def explode_up_to(sizes: list[int], max_size: Column) -> Column:
        return F.explode(
            F.filter(F.lit(sorted(sizes)).cast("array<int>"), lambda n: n <= max_size)
        )

    host_suffix = F.call_function("substring_index", host, F.lit("."), -F.col("depth"))
    digest = _digest(host_suffix, F.substring(path, 1, F.col("length")))
    candidates = (
        urls.distinct()
        .withColumn("depth", explode_up_to(depths, host_depth))
        .withColumn("length", explode_up_to(lengths, F.length(path)))
        .select("*", _hash_prefix(digest, prefix_bytes))
    )
    rule = F.concat(host, path).alias("rule")
    precedence = F.struct(F.length(rule), F.length(host), "verdict", rule).alias(
        "precedence"
    )
    hashed_rules = rules.select(_digest(host, path).alias("digest"), precedence)
    return stored(
        candidates.join(
            hashed_rules.select("*", _hash_prefix(F.col("digest"), prefix_bytes)),
            "prefix",
        )
        .groupBy("host", "path")
        .agg(
            F.max(F.when(digest == F.col("digest"), F.col("precedence"))).alias(
                "winner"
            )
        )
        .filter(F.col("winner").isNotNull())
        .select("host", "path", "winner.rule", "winner.verdict")
    )


def evaluate_urls(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW, prefix_bytes: int = 4
) -> DataFrame:
    """Return ``page_id, host, path, rule, verdict`` for each input row of ``page_id, url``.

    The host extends from the first ``://`` to ``/``, ``?`` or ``#``, with ASCII letters lowercased.
    The path continues to ``?`` or ``#``. Both are empty if the URL is null or has no ``://``.

    A ``(verdict, host, path)`` rule matches URLs on its host or any subdomain whose path starts
    with the rule's path. Precedence goes to the longest rule, then the longest host, then
    ``block``. If no rule matches, ``rule`` is null and the verdict is ``default``. A null rule path
    is treated as empty; rules with a null host or verdict are ignored. Only host depths and path
    lengths that occur in the rules are expanded, which bounds the number of candidates regardless
    of URL length. IDs may be null or duplicated. Other columns are ignored regardless of name, and
    empty input yields no rows.
    """
    urls = pages.select("page_id", *_parse_host_and_path(pages["url"]))
    best_matches = _find_best_matching_rules(urls.drop("page_id"), rules, prefix_bytes)
    verdicts = urls.join(best_matches, ["host", "path"], "left").fillna(
        default, "verdict"
    )
    return verdicts.select("page_id", "host", "path", "rule", "verdict")


def drop_blocked_urls(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Keep the rows whose ``url`` is allowed; see ``evaluate_urls``."""
    host, path = _parse_host_and_path(pages["url"])
    best_matches = _find_best_matching_rules(
        pages.select(host, path), rules, prefix_bytes=4
    )
    overrides = best_matches.filter(F.col("verdict") != default)
    join_condition = (host == overrides["host"]) & (path == overrides["path"])
    return pages.join(
        overrides, join_condition, "left_anti" if default == ALLOW else "left_semi"
    )


# Job entry points.


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each page against ``URL_RULES``. Pages that match no rule are allowed."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet")
    return evaluate_urls(pages, create_rule_table(spark, URL_RULES))


def main(data_dir: str, output_dir: str) -> None:
    """Write the verdicts as Parquet to ``output_dir``, which must not already exist."""
    spark = SparkSession.builder.appName("url-rules").config(map=SETTINGS).getOrCreate()
    url_verdicts(spark, data_dir).write.parquet(output_dir)


if __name__ == "__main__":
    main(*sys.argv[1:])
