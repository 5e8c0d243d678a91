"""Remove passages that are exact or near duplicates of a passage in an earlier document.

1. Split each text into runs of windows that share their min-hashes; see ``compact_windows``.
2. Pair each run with the earliest run that has the same signature, so the number of pairs stays
   linear rather than quadratic, even for a passage that occurs in millions of documents.
3. Merge paired intervals that lie along one diagonal, or overlap in both texts, into candidates.
   Only these excerpts are fetched, and ``passage_pairs`` verifies them exactly.
4. When more than two runs share a signature, the later ones have not been compared with each other.
   ``passage_crowds`` finds the remaining repeats among them using longer join keys.
"""

import math
import sys
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelworks.llm.compact_windows import compact_windows
from parcelworks.llm.passage_crowds import find_missed_repeats
from parcelworks.llm.passage_pairs import (
    EXCERPT_COLUMNS,
    SOURCE_COLUMNS,
    PassageMatch,
    byte_ranges,
    fetch_excerpts,
    merge_overlapping_ranges,
    verified,
    with_overlap_start,
)
from parcelworks.llm.texts import (
    distinct,
    flat_map_texts,
    select_keyed_texts,
    to_list_array,
    make_text_udf,
    mix64,
    split_words,
    to_struct_array,
)
from parcelworks.workspace import SETTINGS, stored

SIGNATURES = "signature long, doc_id long, span long, leading boolean"

# Bucket sizes in bytes for start offsets (page) and diagonals (lane). Runs sharing both are merged.
_PAGE, _LANE = 4096, 1024

_CLEANED = (
    "n_removed_chars long, "
    "passages array<struct<start: int, end: int, source_ids: array<long>, similarity: double>>, "
    "text string"
)


def _compute_band_runs(
    tokens: np.ndarray, bounds: np.ndarray, band: int, match: PassageMatch
) -> tuple:
    """Intersect a band's compact windows; return each run's signature and first and last start."""
    seeds = range(band * match.band_hashes, (band + 1) * match.band_hashes)
    windows_per_hash = [
        compact_windows(mix64(tokens, seed), bounds, match.width) for seed in seeds
    ]
    first = distinct(
        np.concatenate([first_starts for _, first_starts, _ in windows_per_hash])
    )
    last = distinct(
        np.concatenate([last_starts for _, _, last_starts in windows_per_hash])
    )
    signature = np.zeros(len(first), np.uint64)
    for roots, first_starts, _ in windows_per_hash:
        minima = tokens[roots[first_starts.searchsorted(first, "right") - 1]]
        signature = mix64(signature ^ minima, band)
    continues_run = np.zeros(len(first) + 1, bool)
    continues_run[1:-1] = (signature[1:] == signature[:-1]) & (
        first[1:] == last[:-1] + 1
    )
    return (
        signature[~continues_run[:-1]],
        first[~continues_run[:-1]],
        last[~continues_run[1:]],
    )


def _build_signature_runs(texts: DataFrame, match: PassageMatch) -> DataFrame:
    """Merge the start intervals of each band's compact windows into runs with the same signature.

    ``span`` packs a run's start byte and length into one long. It is padded on each side by as many
    words as a matching window may lack, to include the ends of a passage whose outermost windows
    did not match. ``leading`` marks the first run with a given signature in each text.
    """
    margin = math.ceil((1 - match.threshold) * match.width)

    def compute_signatures(batch: pa.RecordBatch) -> dict:
        words = split_words(batch["text"])
        tokens = words.shingle_hashes(match.shingle_words)
        bounds = words.shingle_bounds(match.shingle_words)
        runs = [
            _compute_band_runs(tokens, bounds, band, match)
            for band in range(match.bands)
        ]
        signature, first, last = map(np.concatenate, zip(*runs))
        text_indices = bounds.searchsorted(first, "right") - 1
        word_offsets = (words.bounds - bounds)[text_indices]
        stops = last + word_offsets + match.min_words
        start, end = byte_ranges(
            words, text_indices, first + word_offsets - margin, stops + margin
        )
        is_leading = np.zeros(len(first), bool)
        is_leading[
            np.unique(signature + text_indices.astype(np.uint64), return_index=True)[1]
        ] = True
        return {
            "signature": signature.view(np.int64),
            "doc_id": batch["doc_id"].take(text_indices),
            "span": start << 32 | (end - start),
            "leading": is_leading,
        }

    return flat_map_texts(
        texts.select("doc_id", "text"), compute_signatures, SIGNATURES
    )


def _unpack_span(span: str) -> tuple[Column, Column]:
    """Return a run's start (inclusive) and end (exclusive) byte offsets."""
    start = F.shiftright(span, 32)
    return start.cast("int"), (start + F.col(span).bitwiseAND(2**32 - 1)).cast("int")


def _find_candidates(texts: DataFrame, match: PassageMatch) -> DataFrame:
    """Return byte ranges ``doc_id, start, end`` that may repeat ``source_id, source_start, ...``.

    ``crowded`` marks candidates with a signature that is shared by more than two runs.
    """
    runs = stored(_build_signature_runs(texts, match))
    signature_stats = runs.groupBy("signature").agg(
        F.min("doc_id").alias("source_id"),
        F.max("doc_id").alias("last_id"),
        F.min_by("span", F.when(F.col("leading"), F.col("doc_id"))).alias(
            "source_span"
        ),
        (F.count("*") > 2).alias("crowded"),
    )
    earliest_runs = stored(
        signature_stats.filter(F.col("source_id") < F.col("last_id")).drop("last_id")
    )
    (start, end), (source_start, source_end) = _unpack_span("span"), _unpack_span(
        "source_span"
    )
    offset_bucket = F.floor(start / _PAGE)
    diagonal_bucket = F.round((start - source_start) / _LANE)
    pair_keys = ["doc_id", "source_id"]
    source_aggregates = (
        F.min("source_start").alias("source_start"),
        F.max("source_end").alias("source_end"),
        F.bool_or("crowded").alias("crowded"),
    )
    bucketed_ranges = (
        runs.join(earliest_runs.hint("shuffle_hash"), "signature")
        .filter(
            (F.col("doc_id") != F.col("source_id"))
            | (F.col("span") != F.col("source_span"))
        )
        .withColumns({"source_start": source_start, "source_end": source_end})
        .groupBy(
            *pair_keys,
            offset_bucket.alias("page"),
            diagonal_bucket.cast("int").alias("lane"),
        )
        .agg(F.min(start).alias("start"), F.max(end).alias("end"), *source_aggregates)
    )
    bucketed_ranges = with_overlap_start(
        bucketed_ranges, pair_keys, "source_start", "source_end", "stretch"
    )
    return stored(
        merge_overlapping_ranges(
            bucketed_ranges, [*pair_keys, "stretch"], *source_aggregates
        ).drop("stretch")
    )


def _find_repeats(texts: DataFrame, match: PassageMatch) -> DataFrame:
    """Return the byte ranges that repeat an earlier document. Ranges may overlap."""
    candidates = _find_candidates(texts, match)
    all_ranges = candidates.select(*EXCERPT_COLUMNS, "crowded").union(
        candidates.select(*SOURCE_COLUMNS, "crowded")
    )
    has_frequent_signature = F.bool_or("crowded").alias("crowded")
    merged_ranges = merge_overlapping_ranges(
        all_ranges.distinct(), ["doc_id"], has_frequent_signature
    )
    pairs = candidates.filter(F.col("doc_id") != F.col("source_id")).drop("crowded")
    pair_ranges = (
        pairs.select(EXCERPT_COLUMNS)
        .union(pairs.select(SOURCE_COLUMNS))
        .withColumn("crowded", F.lit(False))
    )
    ranges_to_fetch = (
        pair_ranges.union(merged_ranges.filter(F.col("crowded")))
        .groupBy(EXCERPT_COLUMNS)
        .agg(has_frequent_signature)
    )
    excerpts = stored(fetch_excerpts(ranges_to_fetch, texts))
    verified_repeats = stored(verified(pairs, excerpts, match))
    missed_repeats = find_missed_repeats(
        excerpts.filter(F.col("crowded")).drop("crowded"), verified_repeats, match
    )
    return reduce(DataFrame.union, missed_repeats, verified_repeats)


def _cut(texts: pa.Array, repeats: pa.ListArray) -> pa.StructArray:
    """Merge each text's sorted byte ranges where they overlap or touch, and remove those passages.

    The returned ``text`` is null for rows with nothing to remove.
    """
    counts = pc.list_value_length(repeats).fill_null(0).to_numpy()
    rows = np.repeat(np.arange(len(texts)), counts)
    flat_repeats = repeats.flatten()
    start, end, source, similarity = (
        column.to_numpy() for column in flat_repeats.flatten()
    )
    is_group_start = np.ones(len(rows), bool)
    is_group_start[1:] = (rows << 32 | start)[1:] > np.maximum.accumulate(
        rows << 32 | end
    )[:-1]
    group_starts = np.flatnonzero(is_group_start)
    offsets = np.column_stack(
        [start[group_starts], np.maximum.reduceat(end, group_starts)]
    )
    bounds = rows[group_starts].searchsorted(np.arange(len(texts) + 1))

    cleaned_texts = [None] * len(texts)
    n_removed_chars = np.zeros(len(texts), np.int64)
    for row in np.flatnonzero(counts):
        raw, row_slice = texts[row].as_buffer().to_pybytes(), slice(
            bounds[row], bounds[row + 1]
        )
        segment_ranges = pairwise([0, *offsets[row_slice].ravel().tolist(), len(raw)])
        segments = [
            raw[left:right].decode(errors="ignore") for left, right in segment_ranges
        ]
        cleaned_texts[row], n_removed_chars[row] = "".join(segments[::2]), sum(
            map(len, segments[1::2])
        )
        # Convert byte offsets to character offsets.
        offsets[row_slice] = np.cumsum([*map(len, segments[:-1])]).reshape(-1, 2)
    source_ids = [
        sorted(set(source[a:b].tolist()))
        for a, b in pairwise([*group_starts, len(rows)])
    ]
    passages = to_struct_array(
        start=offsets[:, 0],
        end=offsets[:, 1],
        source_ids=pa.array(source_ids, pa.list_(pa.int64())),
        similarity=np.minimum.reduceat(similarity, group_starts),
    )
    text = pa.array(cleaned_texts, pa.string())
    return to_struct_array(
        n_removed_chars=n_removed_chars,
        passages=to_list_array(bounds, passages),
        text=text,
    )


def remove_repeated_passages(
    docs: DataFrame, match: PassageMatch = PassageMatch()
) -> DataFrame:
    """Return ``doc_id, shares_passage, n_removed_chars, passages, text`` for each row.

    Passages that repeat a document with a smaller id are removed from ``text`` and listed in
    ``passages``, each with its ``start`` and ``end`` (zero-based character offsets in the
    original), its ``source_ids`` and the minimum similarity verified within it. ``shares_passage``
    is also true for the sources, which keep their copy. Words are split on ASCII whitespace, with
    A to Z lowercased, and texts of any length are searched in full.

    Repeats within a single document are kept. Rows with the same id count as one document, so they
    are never deduplicated against each other, and duplicate rows get identical results. A row with
    a null id or text passes through unchanged and is never a source. Other columns are ignored
    regardless of name, and empty input produces empty output.
    """
    texts = select_keyed_texts(docs)
    repeats = _find_repeats(texts.dropna(), match)
    ranges = F.sort_array(
        F.collect_set(F.struct("start", "end", "source_id", "similarity"))
    )
    repeats_per_row = repeats.groupBy("key").agg(ranges.alias("repeats"))
    sources = repeats.select(
        F.col("source_id").alias("doc_id"), F.lit(True).alias("is_source")
    )
    annotations = texts.select("doc_id", "key").join(
        stored(sources.distinct()), "doc_id"
    )
    annotations = (
        annotations.drop("doc_id").distinct().join(repeats_per_row, "key", "full")
    )
    has_repeats = F.col("repeats").isNotNull()
    cleaned = make_text_udf(_cut, _CLEANED)(
        F.when(has_repeats, F.col("text")), "repeats"
    )
    return (
        texts.join(stored(annotations).hint("shuffle_hash"), "key", "left")
        .withColumn("cleaned", cleaned)
        .select(
            "doc_id",
            (F.col("is_source").isNotNull() | has_repeats).alias("shares_passage"),
            "cleaned.n_removed_chars",
            "cleaned.passages",
            F.coalesce("cleaned.text", "text").alias("text"),
        )
    )


# Job entry points that read tables from a data directory.


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's passages of 50+ words seen in an earlier one, and its cleaned text."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return remove_repeated_passages(docs)


def main(data_dir: str, output_dir: str) -> None:
    """Write the cleaned texts as Parquet to ``output_dir``, which must not already exist."""
    spark = SparkSession.builder.appName("passages").config(map=SETTINGS).getOrCreate()
    repeated_passages(spark, data_dir).write.parquet(output_dir)


if __name__ == "__main__":
    main(*sys.argv[1:])
