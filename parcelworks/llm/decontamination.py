"""Detect benchmark contamination in documents with a prefix-filtered set similarity join.

A benchmark *window* is a set of word shingles, each tagged with its offset. A document span of the
same length matches if it contains enough of them (all, by default). If up to m may be missing, a
match must contain one of any m + 1, so only a window's m + 1 rarest shingles, its *prefix*, are
joined. Each joined shingle determines a candidate span, which is verified by exact word comparison.

The corpus is scanned once. A size-capped Bloom filter of the benchmark shingles drops other shingles
before the shuffle. It has no false negatives, and the benchmark itself is never broadcast.
"""

import sys
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parcelworks.llm.texts import (
    NOT_ALPHANUMERIC,
    sizes_to_offsets,
    select_keyed_texts,
    let,
    to_list_array,
    make_text_udf,
    row_key,
    split_words,
    to_struct_array,
)
from parcelworks.workspace import SETTINGS, stored

MAX_FILTER_BITS = 2**28

_BITS_PER_SHINGLE = 256
_PROBE_SHIFTS = 0, 32


@dataclass(frozen=True)
class ContaminationRule:
    """Thresholds for matching benchmark windows and flagging documents as contaminated.

    A window is ``window_words`` consecutive words of an item, or the whole item if it is shorter.
    A match needs at least a ``containment`` fraction of its shingles at the same offsets (1 means
    verbatim). A document is contaminated if it has matches covering at least ``hit_percent``
    percent of its words; at least one match is always required.
    """

    window_words: int = 13
    shingle_words: int = 5
    containment: float = 1.0
    hit_percent: float = 5

    def __post_init__(self) -> None:
        if not (
            1 <= self.shingle_words <= self.window_words and 0 < self.containment <= 1
        ):
            raise ValueError(
                "a shingle must fit a window, and containment lie between 0 and 1"
            )


def _build_benchmark_windows(
    benchmark: DataFrame, rule: ContaminationRule
) -> DataFrame:
    """Return ``item_id``, ``window`` (space-joined words) and ``shingles`` (hashes) per window."""
    width = rule.shingle_words

    def compute_shingles(texts: pa.Array) -> pa.StructArray:
        words = split_words(texts, NOT_ALPHANUMERIC)
        padded = words.padded(width)
        hashes = padded.shingle_hashes(width).view(np.int64)
        offsets = padded.shingle_bounds(width)
        for short_width in np.unique(
            words.counts()[(words.counts() > 0) & (words.counts() < width)]
        ):
            item_indices = np.flatnonzero(words.counts() == short_width)
            unpadded_hashes = words.shingle_hashes(short_width)[
                words.shingle_bounds(short_width)[item_indices]
            ]
            hashes[offsets[item_indices]] = unpadded_hashes.view(np.int64)
        word_lists = to_list_array(words.bounds, words.vocabulary.take(words.ids))
        return to_struct_array(
            words=word_lists, shingles=to_list_array(offsets, hashes)
        )

    parsed = make_text_udf(
        compute_shingles, "words array<string>, shingles array<long>"
    )(benchmark["text"])
    last_start = F.greatest(F.size("item.words") - rule.window_words + 1, F.lit(1))
    start = F.col("start")
    return stored(
        benchmark.select(
            F.col("item_id").cast("string").alias("item_id"), parsed.alias("item")
        )
        .filter(F.size("item.words") > 0)
        .withColumn("start", F.explode(F.sequence(F.lit(1), last_start)))
        .select(
            "item_id",
            F.array_join(F.slice("item.words", start, rule.window_words), " ").alias(
                "window"
            ),
            F.slice("item.shingles", start, rule.window_words - width + 1).alias(
                "shingles"
            ),
        )
        .distinct()
    )


def _build_bloom_filter(windows: DataFrame, n_shingles: int) -> np.ndarray:
    """Set two bits per shingle in a filter sized to a power of two, up to ``MAX_FILTER_BITS``."""
    n_bits = min(
        64 << (n_shingles * _BITS_PER_SHINGLE // 64).bit_length(), MAX_FILTER_BITS
    )
    bit_indices = (
        F.shiftright("shingle", shift).bitwiseAND(n_bits - 1) for shift in _PROBE_SHIFTS
    )
    mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), (F.col("bit") % 64).cast("int")
    )
    word_masks = (
        windows.select(F.explode("shingles").alias("shingle"))
        .select(F.explode(F.array(*bit_indices)).alias("bit"))
        .groupBy(F.shiftright("bit", 6).alias("word"))
        .agg(F.bit_or(mask).alias("mask"))
        .toArrow()
    )
    bitset = np.zeros(n_bits // 64, np.int64)
    bitset[word_masks["word"].to_numpy()] = word_masks["mask"].to_numpy()
    return bitset


def _scan_documents(
    docs: DataFrame, windows: DataFrame, rule: ContaminationRule
) -> DataFrame:
    """Return each row's ``n_words``, Bloom filter hits (``probes``) and context words (``near``).

    Each probe has a ``shingle`` hash, its ``position`` in the text and its index in ``near`` (``at``).
    """
    width = F.least(F.size(F.split("window", " ")), F.lit(rule.shingle_words))
    n_windows, widths = windows.agg(F.count("*"), F.collect_set(width)).first()
    bloom_filter = docs.sparkSession.sparkContext.broadcast(
        _build_bloom_filter(windows, n_windows)
    )
    max_offset = rule.window_words - rule.shingle_words

    def scan_batch(texts: pa.Array) -> pa.StructArray:
        words = split_words(texts, NOT_ALPHANUMERIC)
        bitset = bloom_filter.value
        starts = np.zeros(0, np.int64)
        shingles = np.zeros(0, np.int64)
        for width in widths:
            candidate_starts = words.shingle_starts(width)
            hashes = words.shingle_hashes(width).view(np.int64)
            for shift in _PROBE_SHIFTS:
                bit_indices = (hashes >> shift) & (64 * len(bitset) - 1)
                hit_indices = np.flatnonzero(
                    (bitset[bit_indices >> 6] >> (bit_indices & 63)) & 1
                )
                candidate_starts = candidate_starts[hit_indices]
                hashes = hashes[hit_indices]
            starts = np.append(starts, candidate_starts)
            shingles = np.append(shingles, hashes)
        order = starts.argsort(kind="stable")
        starts, shingles = starts[order], shingles[order]
        doc_indices = words.bounds.searchsorted(starts, "right") - 1

        # Emit only the words that could fall inside a window containing a probe.
        is_context = np.zeros(len(words.ids), bool)
        first_word = words.bounds[doc_indices]
        last_word = words.bounds[doc_indices + 1] - 1
        for offset in range(-max_offset, rule.window_words):
            is_context[np.clip(starts + offset, first_word, last_word)] = True
        context_indices = np.flatnonzero(is_context)
        context_offsets = context_indices.searchsorted(words.bounds)
        probes = to_struct_array(
            shingle=shingles,
            position=starts - words.bounds[doc_indices],
            at=context_indices.searchsorted(starts) - context_offsets[doc_indices],
        )
        return to_struct_array(
            n_words=words.counts(),
            probes=to_list_array(
                sizes_to_offsets(np.bincount(doc_indices, minlength=len(texts))), probes
            ),
            near=to_list_array(
                context_offsets, words.vocabulary.take(words.ids[context_indices])
            ),
        )

    probes_type = "array<struct<shingle: long, position: int, at: int>>"
    scan_result = make_text_udf(
        scan_batch, f"n_words long, probes {probes_type}, near array<string>"
    )("text")
    return stored(
        select_keyed_texts(docs)
        .withColumn("scan", scan_result)
        .select("doc_id", "key", "scan.*")
    )


def _min_matching_shingles(n_shingles: Column, rule: ContaminationRule) -> Column:
    """Return the minimum number of matching shingles required for a window to match."""
    return F.ceil(rule.containment * n_shingles - 1e-9)


def _select_prefix_shingles(
    windows: DataFrame, scanned_docs: DataFrame, rule: ContaminationRule
) -> DataFrame:
    """Select each window's rarest shingles by corpus frequency, then drop any that never occur."""
    shingle_counts = (
        scanned_docs.select(F.explode("probes.shingle").alias("shingle"))
        .groupBy("shingle")
        .count()
    )
    n_shingles = F.size("shingles").alias("n_shingles")
    window_shingles = (
        windows.drop("item_id")
        .distinct()
        .select(
            "window", n_shingles, F.posexplode("shingles").alias("offset", "shingle")
        )
    )
    by_frequency = Window.partitionBy("window").orderBy(
        F.asc_nulls_first("count"), "offset"
    )
    max_missing = F.col("n_shingles") - _min_matching_shingles(
        F.col("n_shingles"), rule
    )
    return (
        window_shingles.join(stored(shingle_counts), "shingle", "left")
        .withColumn("rank", F.row_number().over(by_frequency))
        .filter((F.col("rank") <= max_missing + 1) & (F.col("count") > 0))
        .select("shingle", "offset", "window", "n_shingles")
        .withColumn("size", F.size(F.split("window", " ")))
    )


def _find_occurrences(
    windows: DataFrame, scanned_docs: DataFrame, rule: ContaminationRule
) -> DataFrame:
    """Return ``key, start, size, window`` for each match; ``start`` is a zero-based word index."""
    max_offset = rule.window_words - rule.shingle_words
    context_index, n_preceding, start, size = map(
        F.col, ("at", "lead", "start", "size")
    )
    probes = (
        scanned_docs.select("key", "n_words", "near", F.inline("probes"))
        .withColumn("lead", F.least(context_index, F.lit(max_offset)))
        .withColumn(
            "near",
            F.slice(
                "near", context_index - n_preceding + 1, n_preceding + rule.window_words
            ),
        )
    )

    def count_matching_shingles(word_matches: Column) -> Column:
        width = size - F.col("n_shingles") + 1
        offsets = F.sequence(F.lit(1), F.col("n_shingles"))
        return F.size(
            F.filter(offsets, lambda i: F.array_min(F.slice(word_matches, i, width)))
        )

    candidate_span = F.slice(
        "near", F.greatest(n_preceding - F.col("offset") + 1, F.lit(1)), size
    )
    word_matches = F.zip_with(
        candidate_span, F.split("window", " "), lambda a, b: a.eqNullSafe(b)
    )
    return stored(
        probes.join(
            stored(_select_prefix_shingles(windows, scanned_docs, rule)), "shingle"
        )
        .withColumn("start", F.col("position") - F.col("offset"))
        .filter((size <= F.col("n_words")) & start.between(0, F.col("n_words") - size))
        .filter(
            let(word_matches, count_matching_shingles)
            >= _min_matching_shingles(F.col("n_shingles"), rule)
        )
        .select("key", "start", "size", "window")
        .distinct()
    )


def _build_report(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule
) -> DataFrame:
    """Aggregate window matches into matched word positions and benchmark item ids per row."""
    windows = _build_benchmark_windows(benchmark, rule)
    scanned_docs = _scan_documents(docs, windows, rule)
    matches = _find_occurrences(windows, scanned_docs, rule)
    word_position = F.explode(
        F.sequence("start", F.col("start") + F.col("size") - 1)
    ).alias("word")
    hits = (
        matches.select("key", word_position)
        .groupBy("key")
        .agg(F.collect_set("word").alias("hit"))
    )
    matched_items = matches.select("key", "window").join(
        windows.select("window", "item_id"), "window"
    )
    matched_items = matched_items.groupBy("key").agg(
        F.collect_set("item_id").alias("items")
    )
    hit_words, item_ids = (
        F.sort_array(F.coalesce(name, F.array())) for name in ("hit", "items")
    )
    n_hit = F.size(hit_words).cast("long")
    return scanned_docs.join(
        stored(hits.join(matched_items, "key")), "key", "left"
    ).select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        ((n_hit > 0) & (100 * n_hit >= rule.hit_percent * F.col("n_words"))).alias(
            "contaminated"
        ),
        item_ids.alias("item_ids"),
        hit_words.alias("hit_words"),
        "key",
    )


def contamination_report(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Return ``doc_id, n_words, n_hit, contaminated, item_ids, hit_words`` for each row.

    ``benchmark`` has ``item_id`` and ``text``. Words are runs of ASCII letters, digits and non-ASCII
    code points, with A to Z lower-cased. ``hit_words`` are the zero-based positions of the words
    covered by matches. ``item_ids`` are the distinct ids of the matched items, sorted as strings.

    Texts are not truncated, and a null text has no words. Items with a null id count towards hits
    but are omitted from ``item_ids``. Document ids may be null or duplicated. An empty benchmark
    flags no documents. Other columns are ignored regardless of their names, and empty ``docs``
    yields no rows.
    """
    return _build_report(docs, benchmark, rule).drop("key")


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Drop the rows that ``contamination_report`` flags as contaminated."""
    contaminated = _build_report(docs, benchmark, rule).filter(F.col("contaminated"))
    contaminated_keys = stored(contaminated.select("key").distinct()).hint(
        "shuffle_hash"
    )
    return docs.join(
        contaminated_keys, row_key(docs) == contaminated_keys["key"], "left_anti"
    )


# Job entry points that read their input tables from a data directory.


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's 13-gram benchmark overlap, with a count and hash of matched item ids."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    benchmark = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    return contamination_report(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def main(data_dir: str, output_dir: str) -> None:
    """Write the contamination report as Parquet to ``output_dir``, which must not already exist."""
    spark = (
        SparkSession.builder.appName("decontamination")
        .config(map=SETTINGS)
        .getOrCreate()
    )
    benchmark_contamination(spark, data_dir).write.parquet(output_dir)


if __name__ == "__main__":
    main(*sys.argv[1:])
