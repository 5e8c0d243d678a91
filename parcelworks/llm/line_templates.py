"""Remove boilerplate lines using a fixed-depth template tree (based on He et al., ICWS 2017).

Each line is routed to a *leaf* by its token count and then by its leading tokens. Tokens containing
a digit are masked as variables up front. Within a leaf, each line keeps the tokens that occur most
often at the same position, and the rest are replaced with ``<*>`` to form its *template*.

The published parser merges a leaf's lines sequentially. Counting tokens instead requires only
aggregations, so the result is order-independent and a skewed leaf is distributed across all tasks.
"""

import sys
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelworks.llm.texts import (
    WORD_PATTERN,
    Words,
    flat_map_texts,
    select_keyed_texts,
    let,
    to_list_array,
    make_text_udf,
    row_key,
    mix64,
    split_words,
    unique_column_name,
)
from parcelworks.workspace import SETTINGS, stored

WILDCARD = "<*>"

_LINE_KEY = ["leaf", "digest"]


@dataclass(frozen=True)
class TemplateTree:
    """Settings for parsing lines and detecting recurring templates.

    ``constant_share`` is the minimum fraction of a line's tokens left unchanged. A template is
    recurring if it appears in at least ``min_documents`` documents.
    """

    leading_tokens: int = 2
    constant_share: float = 2 / 3
    min_documents: int = 5

    def route(self, batch: pa.RecordBatch) -> dict:
        """Compute the leaf hash and a digest of the masked tokens for each non-blank line."""
        lines = pc.split_pattern(pc.fill_null(batch["text"], ""), "\n")
        words, is_variable = _tokenize_lines(lines.flatten())
        line_indices = np.flatnonzero(words.counts())
        starts = words.bounds[line_indices]
        counts = words.counts()[line_indices]
        positions = np.arange(len(words.ids)) - np.repeat(starts, counts)
        token_hashes = mix64(
            np.where(is_variable, 0, words.hashes()) + positions.astype(np.uint64)
        )
        prefix_hashes = np.add.reduceat(
            np.where(positions < self.leading_tokens, token_hashes, 0), starts
        )
        doc_indices = pc.list_parent_indices(lines).to_numpy()[line_indices]
        return {
            "doc_id": batch["doc_id"].take(doc_indices),
            "key": batch["key"].take(doc_indices),
            "number": line_indices - lines.offsets.to_numpy()[doc_indices],
            "leaf": prefix_hashes.view(np.int64) + counts,
            "digest": np.add.reduceat(token_hashes, starts).view(np.int64),
        }


def _tokenize_lines(lines: pa.Array) -> tuple[Words, np.ndarray]:
    """Tokenize lines and flag tokens containing a digit as variables, except in data rows.

    A data row is a line whose first token and a majority of all tokens contain a digit.
    """
    words = split_words(lines, lower=False)
    has_digit = pc.match_substring_regex(words.vocabulary, "[0-9]")
    has_digit = has_digit.to_numpy(zero_copy_only=False)[words.ids]
    line_indices = words.owners()
    is_numeric = (
        2 * np.bincount(line_indices[has_digit], minlength=len(lines)) > words.counts()
    )
    return words, has_digit & ~(
        is_numeric[line_indices] & has_digit[words.bounds[line_indices]]
    )


def _masked_tokens(lines: pa.Array) -> pa.ListArray:
    words, is_variable = _tokenize_lines(lines)
    tokens = words.vocabulary.cast(pa.string()).take(words.ids)
    return to_list_array(words.bounds, pc.if_else(is_variable, WILDCARD, tokens))


def _fetch_line_tokens(variants: DataFrame, texts: DataFrame) -> DataFrame:
    """Fetch the masked tokens of each distinct line from one document that contains it."""
    line_refs = F.collect_list(F.struct(*_LINE_KEY, "uses", "number")).alias("wanted")

    def select_lines(lines: Column) -> Column:
        return F.transform(
            "wanted", lambda ref: ref.withField("line", lines[ref["number"]])
        )

    return stored(
        texts.join(
            stored(variants.groupBy("key").agg(line_refs)).hint("shuffle_hash"), "key"
        )
        .select(F.inline(let(F.split("text", "\n"), select_lines)))
        .distinct()
        .select(
            *_LINE_KEY,
            "uses",
            make_text_udf(_masked_tokens, "array<string>")("line").alias("tokens"),
        )
    )


def _extract_templates(variants: DataFrame, constant_share: float) -> DataFrame:
    """Build each line's template: keep its highest-support tokens (with ties) and mask the rest."""
    token_rows = variants.select(
        *_LINE_KEY, "uses", F.posexplode("tokens").alias("place", "token")
    )
    token_key = ["leaf", "place", "token"]
    support = token_rows.groupBy(*token_key).agg(F.sum("uses").alias("support"))
    sorted_tokens = F.sort_array(F.collect_list(F.struct("place", "token", "support")))
    n_constants = F.greatest(
        F.ceil(constant_share * F.size("cells") - 1e-9).cast("int"), F.lit(1)
    )

    def render_template(min_support: Column) -> Column:
        tokens = F.transform(
            "cells", lambda x: F.when(x["support"] >= min_support, x["token"])
        )
        return F.array_join(tokens, " ", null_replacement=WILDCARD)

    template = let(
        F.element_at(F.sort_array("cells.support", asc=False), n_constants),
        render_template,
    )
    scored_lines = (
        token_rows.join(stored(support), token_key)
        .groupBy(*_LINE_KEY)
        .agg(sorted_tokens.alias("cells"))
    )
    return scored_lines.select(*_LINE_KEY, template.alias("template"))


def _parse(docs: DataFrame, tree: TemplateTree) -> tuple[DataFrame, DataFrame]:
    """Return the candidate lines with their templates, and a summary of recurring templates."""
    texts = select_keyed_texts(docs)
    schema = "doc_id long, key long, number int, leaf long, digest long"
    lines = stored(flat_map_texts(texts, tree.route, schema))
    leaves = lines.groupBy("leaf").count().filter(F.col("count") >= tree.min_documents)
    lines = stored(lines.join(stored(leaves.select("leaf")), "leaf", "left_semi"))
    variants = lines.groupBy(*_LINE_KEY).agg(
        F.count("*").alias("uses"),
        F.min("key").alias("key"),
        F.min_by("number", "key").alias("number"),
    )
    templates = _extract_templates(
        _fetch_line_tokens(variants, texts), tree.constant_share
    )
    lines = stored(lines.join(stored(templates), _LINE_KEY).drop(*_LINE_KEY))
    sort_key = F.struct(F.col("doc_id").isNull(), "doc_id", "key", "number")
    summary = lines.groupBy("template").agg(
        F.count_distinct("key").alias("n_documents"),
        F.count("*").alias("n_lines"),
        F.min(sort_key).alias("first"),
    )
    return lines, summary.filter(F.col("n_documents") >= tree.min_documents)


def find_recurring_templates(
    docs: DataFrame, tree: TemplateTree = TemplateTree()
) -> DataFrame:
    """Return ``template, n_documents, n_lines, first_doc_id`` for each recurring template."""
    return (
        _parse(docs, tree)[1]
        .withColumn("first_doc_id", F.col("first.doc_id"))
        .drop("first")
    )


def _strip_lines(
    docs: DataFrame, tree: TemplateTree, keep_first: bool, count_col: str
) -> DataFrame:
    """Remove recurring lines from ``text`` and add the number removed as ``count_col``."""
    lines, recurring = _parse(docs, tree)
    lines = lines.join(stored(recurring.select("template", "first")), "template")
    if keep_first:
        is_first = (F.col("key") == F.col("first.key")) & (
            F.col("number") == F.col("first.number")
        )
        lines = lines.filter(~is_first)
    key_col = unique_column_name(docs, "key")
    dropped_col = unique_column_name(docs, "gone")
    lines_to_drop = lines.groupBy(F.col("key").alias(key_col)).agg(
        F.collect_set("number").alias(dropped_col)
    )

    def rebuild_text(doc_lines: Column) -> Column:
        keep_indices = F.array_except(
            F.sequence(F.lit(0), F.size(doc_lines) - 1), dropped_col
        )
        return F.array_join(F.transform(keep_indices, lambda i: doc_lines[i]), "\n")

    text = F.when(F.col(dropped_col).isNull(), F.col("text")).otherwise(
        let(F.split("text", "\n"), rebuild_text)
    )
    joined = docs.join(
        stored(lines_to_drop).hint("shuffle_hash"),
        row_key(docs) == F.col(key_col),
        "left",
    )
    n_dropped = F.zeroifnull(F.array_size(dropped_col)).cast("long")
    return joined.withColumns({"text": text, count_col: n_dropped}).drop(
        key_col, dropped_col
    )


def strip_recurring_lines(
    docs: DataFrame, tree: TemplateTree = TemplateTree(), keep_first: bool = True
) -> DataFrame:
    """Remove recurring lines and return ``doc_id, text, n_dropped_lines`` for each row.

    Lines are split on ``\\n`` and tokens on ASCII whitespace. With ``keep_first``, each template's
    first occurrence in the document with the smallest ID is retained, so heavily duplicated text
    is not lost entirely. Null IDs sort last. Duplicate rows count as one document and get identical
    results. Blank lines and null or empty texts are unchanged; long lines are compared in full.
    Extra columns are ignored regardless of name. Empty input produces empty output.
    """
    return _strip_lines(
        docs.select("doc_id", "text"), tree, keep_first, "n_dropped_lines"
    )


def drop_recurring_lines(
    docs: DataFrame, tree: TemplateTree = TemplateTree(), keep_first: bool = True
) -> DataFrame:
    """Clean ``text`` as in ``strip_recurring_lines`` and drop rows whose words were all removed."""
    count_col = unique_column_name(docs, "n_dropped_lines")
    stripped = _strip_lines(docs, tree, keep_first, count_col)
    return stripped.filter(
        (F.col(count_col) == 0) | F.col("text").rlike(WORD_PATTERN)
    ).drop(count_col)


# Job entry points that read tables from a data directory.


def texts_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents and strip lines whose template recurs in at least five documents."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return strip_recurring_lines(docs)


def main(data_dir: str, output_dir: str) -> None:
    """Write the cleaned texts as Parquet. The output directory must not already exist."""
    spark = (
        SparkSession.builder.appName("line-templates")
        .config(map=SETTINGS)
        .getOrCreate()
    )
    texts_without_boilerplate(spark, data_dir).write.parquet(output_dir)


if __name__ == "__main__":
    main(*sys.argv[1:])
