"""Text quality rules: a table of thresholds compiled into a single projection of built-in functions.

No shuffle or UDF is needed. Words are delimited by ASCII whitespace, and lines without a word are
ignored. The following counts are computed for each text:

- ``n_words``, ``n_lines``, and ``word_chars``, the number of code points in words
- ``n_symbols``: occurrences of the characters ``# * $ % & | < >``
- ``n_stop_words``: stop words, ignoring case and surrounding punctuation
- ``n_repeat_words``: words covered by a duplicate 5-gram, including its first occurrence
- ``n_dup_lines``: lines that duplicate an earlier line
- ``n_bullet_lines``, ``n_ellipsis_lines``: lines that begin with a bullet or end in an ellipsis
"""

import sys
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelworks.llm.texts import WORD_PATTERN, let
from parcelworks.workspace import SETTINGS

REPEAT_NGRAM_SIZE = 5

# Each ratio's numerator and denominator.
RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbol_ratio": ("n_symbols", "n_words"),
    "stop_word_ratio": ("n_stop_words", "n_words"),
    "repeat_word_ratio": ("n_repeat_words", "n_words"),
    "dup_line_ratio": ("n_dup_lines", "n_lines"),
    "bullet_line_ratio": ("n_bullet_lines", "n_lines"),
    "ellipsis_line_ratio": ("n_ellipsis_lines", "n_lines"),
}

# The most common function words in English, German, French and Spanish.
STOP_WORDS = (
    *"the of and to a in is that it for was with as on be by this are from have".split(),
    *"der die und den von zu das mit sich des auf für ist im dem nicht ein eine".split(),
    *"de la le et les en un du une que est pour qui dans par sur au avec".split(),
    *"el y los del se las por con no una su para es al lo".split(),
)


class Threshold(NamedTuple):
    """Inclusive bounds on a count or ratio, applied to texts with at least ``from_words`` words.

    ``from_words`` exempts texts that are too short for a ratio to be meaningful.
    """

    measure: str
    least: float | None = None
    most: float | None = None
    from_words: int = 0


THRESHOLDS = (
    Threshold("n_words", least=10),
    Threshold("mean_word_length", least=2, most=12),
    Threshold("symbol_ratio", most=0.1),
    Threshold("stop_word_ratio", least=0.03, from_words=50),
    Threshold("repeat_word_ratio", most=0.2),
    Threshold("dup_line_ratio", most=0.4),
    Threshold("bullet_line_ratio", most=0.9, from_words=50),
    Threshold("ellipsis_line_ratio", most=0.3, from_words=50),
)


def _duplicate_ngram_coverage(ngrams: Column) -> Column:
    """Count the words covered by duplicate n-grams, sorting first to make duplicates adjacent."""

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            prev_ngram, next_ngram = (
                F.get(sorted_ngrams, i + offset)["run"] for offset in (-1, 1)
            )
            return (entry["run"] == prev_ngram) | (entry["run"] == next_ngram)

        return F.sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        new_word_counts = F.transform(
            starts,
            lambda start, i: F.least(
                start - F.get(starts, i - 1), F.lit(REPEAT_NGRAM_SIZE)
            ),
        )
        return F.aggregate(new_word_counts, F.lit(0), lambda acc, x: acc + x)

    indexed = F.transform(
        ngrams, lambda ngram, i: F.struct(ngram.alias("run"), i.alias("start"))
    )
    return let(let(F.sort_array(indexed), find_duplicate_starts), count_covered_words)


def _count_repeated_words(words: Column) -> Column:
    def compute_coverage(ngrams: Column) -> Column:
        all_distinct = F.size(F.array_distinct(ngrams)) == F.size(ngrams)
        return F.when(all_distinct, 0).otherwise(_duplicate_ngram_coverage(ngrams))

    starts = F.sequence(F.lit(1), F.size(words) - REPEAT_NGRAM_SIZE + 1)
    ngrams = F.transform(
        starts,
        lambda start: F.array_join(F.slice(words, start, REPEAT_NGRAM_SIZE), " "),
    )
    return F.when(
        F.size(words) > REPEAT_NGRAM_SIZE, let(ngrams, compute_coverage)
    ).otherwise(0)


def _counts(
    text: Column, words: Column, lines: Column, stop_words: Sequence[str]
) -> Column:
    def count_matching_lines(pattern: str) -> Column:
        return F.size(F.filter(lines, lambda line: line.rlike(pattern)))

    normalized_words = F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}]+"), 0)
    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.array_join(words, "")),
        "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": _count_repeated_words(words),
        "n_stop_words": F.size(
            F.filter(normalized_words, lambda word: word.isin(list(stop_words)))
        ),
        "n_lines": F.size(lines),
        "n_bullet_lines": count_matching_lines(r"^\s*+[-*•·]\s"),
        "n_ellipsis_lines": count_matching_lines(r"(?s)^(?>.*\S)(?<=\.\.\.|…)"),
    }
    return F.struct(*(count.cast("long").alias(name) for name, count in counts.items()))


def _violates_threshold(threshold: Threshold, counts: Column) -> Column:
    if threshold.measure in RATIOS:
        value = F.try_divide(*(counts[name] for name in RATIOS[threshold.measure]))
    else:
        value = counts[threshold.measure]
    out_of_bounds = (value < F.lit(threshold.least)) | (value > F.lit(threshold.most))
    return out_of_bounds & (counts["n_words"] >= threshold.from_words)


def compile_rules(
    text: Column,
    thresholds: Sequence[Threshold] = THRESHOLDS,
    stop_words: Sequence[str] = STOP_WORDS,
) -> Column:
    """Build a single struct expression with a text's counts, ``failed_rules`` and ``kept``.

    Null text is treated as empty. Bounds are inclusive, and a ratio with a zero denominator
    passes. Runs in about O(n log n) for a text of n words, however repetitive it is.
    """
    text = F.coalesce(text, F.lit(""))

    def apply_thresholds(counts: Column) -> Column:
        violations = (
            F.when(_violates_threshold(rule, counts), rule.measure)
            for rule in thresholds
        )
        failed = F.array_compact(F.array(*violations).cast("array<string>"))
        return counts.withField("failed_rules", failed).withField(
            "kept", F.size(failed) == 0
        )

    def compute_counts(words: Column) -> Column:
        lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
        return let(
            lines, lambda bound_lines: _counts(text, words, bound_lines, stop_words)
        )

    return let(
        let(F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0), compute_counts),
        apply_thresholds,
    )


def evaluate_quality(
    docs: DataFrame,
    thresholds: Sequence[Threshold] = THRESHOLDS,
    stop_words: Sequence[str] = STOP_WORDS,
) -> DataFrame:
    """Return each row's ``doc_id``, even if null or duplicated, and the ``compile_rules`` fields.

    Other columns are ignored regardless of their names. Empty input returns no rows.
    """
    verdict = compile_rules(docs["text"], thresholds, stop_words)
    return docs.select("doc_id", F.inline(F.array(verdict)))


def filter_by_quality(
    docs: DataFrame,
    thresholds: Sequence[Threshold] = THRESHOLDS,
    stop_words: Sequence[str] = STOP_WORDS,
) -> DataFrame:
    """Return the rows that satisfy every threshold."""
    return docs.filter(compile_rules(docs["text"], thresholds, stop_words)["kept"])


# Job entry points that read tables from a data directory.


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document counts and verdicts. ``base_failed`` flags short or repetitive texts."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    n_words = F.col("n_words")
    base_failed = (n_words < 10) | (100 * F.col("n_repeat_words") > 20 * n_words)
    return evaluate_quality(docs).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        base_failed.alias("base_failed"),
        (~base_failed & F.col("kept")).alias("kept"),
        F.array_join("failed_rules", ",").alias("failed_rules"),
    )


def main(data_dir: str, output_dir: str) -> None:
    """Write the verdicts as Parquet to ``output_dir``, which must not already exist."""
    spark = SparkSession.builder.appName("quality").config(map=SETTINGS).getOrCreate()
    quality_verdicts(spark, data_dir).write.parquet(output_dir)


if __name__ == "__main__":
    main(*sys.argv[1:])
