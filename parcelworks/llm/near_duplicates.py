"""Near-duplicate detection using bottom-k sketches from a single hash function.

1. Documents with identical shingle sets form an *equivalence class*, which is represented by its
   first document in later steps.
2. Each sketch hash has a posting list of the documents that contain it. Near-duplicates share most
   of their sketches, so a document is only indexed under its rarest hashes (prefix filtering).
3. Each posting list is compared in *tiles* of bounded size, one task per tile. The union-sketch
   estimate selects candidates, whose texts are then fetched and verified with exact Jaccard
   similarity. A tile returns a spanning forest rather than every matching pair.
4. A posting list too long for one tile is split into tiles that all include a pivot, its most
   typical document, which connects a large duplicate group in linear time. Documents outside that
   group are then compared with the whole list, block by block, so no list is truncated.
"""

import math
import sys
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parcelworks.llm.texts import (
    sizes_to_offsets,
    distinct,
    select_keyed_texts,
    to_list_array,
    map_groups,
    make_text_udf,
    row_key,
    split_words,
    to_struct_array,
    unique_column_name,
)
from parcelworks.operators.components import (
    connected_components,
    map_nodes_to_components,
)
from parcelworks.workspace import SETTINGS, stored

SKETCH = "n_shingles long, digest binary, sketch array<long>"

_MATRIX_CELLS = 2**22
_MILLION = 1_000_000

# Target size of a posting list block. These only affect partitioning, not results.
BLOCK_DOCUMENTS = 500
BLOCK_SHINGLES = 500_000


# Bottom-k sketches of shingle sets and per-tile comparisons.


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and sketch settings for near-duplicate detection.

    Two documents are near-duplicates if the Jaccard similarity of their ``shingle_words``-word
    shingle sets is at least ``threshold``, rounded to six decimals. A sketch holds a set's
    ``sketch_size`` smallest hashes. ``miss_chance`` bounds the false negative probability for a
    pair exactly at the threshold.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    sketch_size: int = 64
    miss_chance: float = 1e-7

    def __post_init__(self) -> None:
        if not (0 < self.threshold <= 1 and 0 < self.miss_chance < 1):
            raise ValueError("threshold and miss_chance must lie between 0 and 1")
        if min(self.shingle_words, self.sketch_size) < 1:
            raise ValueError("shingle_words and sketch_size must be positive")

    def least_estimate(self) -> float:
        """Return the Chernoff lower bound on the estimate for a pair at the threshold."""
        if self.threshold == 1:
            return 1.0
        estimates = np.linspace(0, self.threshold, 1001)[1:]
        divergence = estimates * np.log(estimates / self.threshold)
        divergence += (1 - estimates) * np.log((1 - estimates) / (1 - self.threshold))
        is_unlikely = self.sketch_size * divergence >= -math.log(self.miss_chance)
        return float(estimates[is_unlikely].max(initial=0))

    def sketch(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's shingle set size, 128-bit set digest (null if empty) and sketch."""
        words = split_words(texts).padded(self.shingle_words)
        hashes = words.shingle_hashes(self.shingle_words).view(np.int64)
        spans = pairwise(words.shingle_bounds(self.shingle_words).tolist())
        shingle_sets = [distinct(hashes[start:stop]) for start, stop in spans]
        digests = [
            xxhash.xxh3_128_digest(values) if len(values) else None
            for values in shingle_sets
        ]
        sketches = [values[: self.sketch_size] for values in shingle_sets]
        return to_struct_array(
            n_shingles=pa.array(map(len, shingle_sets), pa.int64()),
            digest=pa.array(digests, pa.binary()),
            sketch=to_list_array(
                sizes_to_offsets([*map(len, sketches)]),
                np.concatenate([hashes[:0], *sketches]),
            ),
        )

    def shortlist(self, tile: pa.RecordBatch) -> dict:
        """Return the tile's documents that have a candidate match by the union-sketch estimate.

        Skips pairs that are already connected or that share an ``earlier`` posting list. Both sets
        are fully known up to the smaller of the two sketches' maximum hashes. That part of their
        union is a uniform sample, and its shared fraction estimates the Jaccard similarity.
        """
        sketches = tile["sketch"].to_numpy(zero_copy_only=False)
        sizes = tile["n_shingles"].to_numpy()
        component = tile["component"].to_numpy()
        is_complete = sizes <= self.sketch_size
        cutoffs = np.where(
            is_complete, np.iinfo(np.int64).max, [sketch[-1] for sketch in sketches]
        )
        sample_sizes = np.array(
            [sketch.searchsorted(cutoffs, "right") for sketch in sketches]
        )
        overlaps = _count_list_overlaps(tile["sketch"])
        min_estimate = np.where(
            is_complete & is_complete[:, None], self.threshold, self.least_estimate()
        )
        is_candidate = (
            overlaps >= min_estimate * (sample_sizes + sample_sizes.T - overlaps) - 1e-6
        )
        is_candidate &= _meets_threshold(
            np.minimum.outer(sizes, sizes), np.maximum.outer(sizes, sizes), self
        )
        is_candidate &= (component != component[:, None]) & (
            _count_list_overlaps(tile["earlier"]) == 0
        )
        has_candidate = is_candidate.any(axis=1)
        return {
            name: tile[name].to_numpy()[has_candidate]
            for name in ("tile", "key", "component")
        }

    def verify(self, tile: pa.RecordBatch) -> dict:
        """Compare the tile's full shingle sets and return a spanning forest of the matches."""
        words = split_words(tile["text"]).padded(self.shingle_words)
        counts = np.diff(words.shingle_bounds(self.shingle_words))
        row_indices = np.repeat(np.arange(len(tile)), counts)
        shingle_ids = words.shingle_ids(self.shingle_words).astype(np.int64)
        shingle_ids, row_indices = np.divmod(
            distinct(shingle_ids * len(tile) + row_indices), len(tile)
        )
        sizes = np.bincount(row_indices, minlength=len(tile))
        overlaps = _count_overlaps(shingle_ids, row_indices, len(tile))
        is_match = _meets_threshold(overlaps, sizes + sizes[:, None] - overlaps, self)

        # Propagate labels until each document has the lowest row index in its component.
        root = np.arange(len(tile))
        while (
            (min_root := np.where(is_match, root, root[:, None]).min(axis=1)) < root
        ).any():
            root = np.minimum(root, min_root)
            root = root[root]
        component = tile["component"].to_numpy()
        needs_edge = component != component[root]
        return {"a": component[needs_edge], "b": component[root][needs_edge]}


def _meets_threshold(
    part: np.ndarray, total: np.ndarray, similarity: SimilarityConfig
) -> np.ndarray:
    """Check ``part / total >= threshold`` in integer arithmetic so rounding cannot drop ties."""
    return part * _MILLION >= round(similarity.threshold * _MILLION) * total


def _count_list_overlaps(sets: pa.ListArray) -> np.ndarray:
    """Return the intersection size for each pair of different lists."""
    values = sets.flatten().to_numpy()
    order = values.argsort()
    row_indices = np.repeat(np.arange(len(sets)), np.diff(sets.offsets.to_numpy()))
    return _count_overlaps(values[order], row_indices[order], len(sets))


def _count_overlaps(
    values: np.ndarray, row_indices: np.ndarray, size: int
) -> np.ndarray:
    """Count the sorted ``values`` shared by each pair of different rows using matrix products."""
    equals_previous = np.zeros(len(values) + 1, bool)
    equals_previous[1:-1] = values[1:] == values[:-1]
    is_shared = equals_previous[1:] | equals_previous[:-1]
    col_indices = np.cumsum(~equals_previous[:-1][is_shared]) - 1
    row_indices = row_indices[is_shared]
    num_cols = int(col_indices[-1]) + 1 if len(col_indices) else 0
    chunk_width = max(min(_MATRIX_CELLS // size, num_cols), 1)
    overlaps = np.zeros((size, size), np.int64)
    for start in range(0, num_cols, chunk_width):
        chunk = slice(*col_indices.searchsorted([start, start + chunk_width]))
        incidence = np.zeros((size, chunk_width), np.float32)
        incidence[row_indices[chunk], col_indices[chunk] - start] = 1
        overlaps += (incidence @ incidence.T).astype(np.int64)
    return overlaps


# Grouping pipeline: equivalence classes, posting lists, tiles and connected components.


def find_near_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id, n_shingles, component_id, kept`` for each row.

    Texts are split on ASCII whitespace, with A to Z lowercased. A text shorter than a shingle
    counts as one shingle, and long texts are not truncated. A group is a connected component of
    near-duplicate pairs. It is identified by its smallest id, and that document is kept.

    A null text or one with no words forms its own group. Null ids sort last. Duplicate rows get
    identical results, while rows that share only an id are separate documents, with ties broken by
    a hash of the text. Other columns are ignored regardless of name, and empty input returns no
    rows.
    """
    return _assign_components(docs, similarity).drop("key")


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row per ``find_near_duplicate_groups`` group, even if that row is duplicated."""
    key_counts = _assign_components(docs, similarity).groupBy("key", "kept").count()
    duplicate_keys = stored(
        key_counts.filter(~F.col("kept") | (F.col("count") > 1))
    ).hint("shuffle_hash")
    unique_docs = docs.join(
        duplicate_keys, row_key(docs) == duplicate_keys["key"], "left_anti"
    )
    repeated_kept_keys = duplicate_keys.filter(F.col("kept"))
    if repeated_kept_keys.isEmpty():
        return unique_docs
    key_col = unique_column_name(docs, "key")
    rows = docs.join(
        repeated_kept_keys, row_key(docs) == repeated_kept_keys["key"], "left_semi"
    )
    return unique_docs.union(
        rows.withColumn(key_col, row_key(rows)).dropDuplicates([key_col]).drop(key_col)
    )


def _assign_components(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Sketch each row, connect the equivalence classes and label components by their first row."""
    texts = select_keyed_texts(docs)
    sketched = texts.withColumn("set", make_text_udf(similarity.sketch, SKETCH)("text"))
    rows = stored(sketched.select("doc_id", "key", "set.*"))
    sort_key = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "key")
    classes = stored(
        rows.filter(F.col("n_shingles") > 0)
        .groupBy("digest", "n_shingles")
        .agg(F.min(sort_key).alias("head"), F.first("sketch").alias("sketch"))
        .withColumn("key", F.col("head.key"))
    )
    component_mappings = _find_connected_components(classes, texts, similarity)
    representatives = classes.select("digest", "head", F.col("key").alias("component"))
    for mapping in component_mappings:
        representatives = map_nodes_to_components(representatives, "component", mapping)
    representatives = stored(representatives)
    canonical_docs = representatives.groupBy("component").agg(
        F.min("head").alias("first")
    )
    canonical_docs = representatives.join(stored(canonical_docs), "component").select(
        "digest", "first"
    )
    canonical_doc = F.coalesce("first", sort_key)
    return rows.join(canonical_docs, "digest", "left").select(
        "doc_id",
        "n_shingles",
        canonical_doc["doc_id"].alias("component_id"),
        (canonical_doc["key"] == F.col("key")).alias("kept"),
        "key",
    )


def _find_connected_components(
    classes: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> list[DataFrame]:
    """Return ``node, component`` mappings that merge all near-duplicates when applied in order."""
    sketches, postings = _build_posting_lists(classes, similarity)
    pivot_key = F.min_by("key", F.struct("position", "key")).alias("typical")
    list_stats = postings.groupBy("list").agg(
        F.count("*").alias("length"), _count_blocks("blocks"), pivot_key
    )
    postings = postings.join(stored(list_stats.filter(F.col("length") > 1)), "list")
    postings = stored(postings.withColumn("component", F.col("key")))
    texts = stored(
        texts.select("key", "text")
        .join(postings.select("key").hint("shuffle_hash"), "key", "left_semi")
        .dropDuplicates(["key"])
    )

    def find_edges(tiles: DataFrame, texts: DataFrame) -> DataFrame:
        members = tiles.select("tile", "key", "component", "earlier").join(
            sketches, "key"
        )
        schema = "tile long, key long, component long"
        candidates = map_groups(members, "tile", similarity.shortlist, schema)
        return map_groups(
            candidates.join(texts, "key"), "tile", similarity.verify, "a long, b long"
        )

    # First pass: hash each document to one block per list and replicate the pivot to all blocks.
    all_blocks = F.sequence(F.lit(0), F.col("blocks") - 1)
    assigned_block = F.array(F.pmod(F.xxhash64("key", "list"), "blocks"))
    blocks = F.when(F.col("key") == F.col("typical"), all_blocks).otherwise(
        assigned_block
    )
    tiles = postings.withColumn("block", F.explode(blocks))
    tiles = tiles.withColumn("tile", F.xxhash64("list", "block"))
    components = connected_components(find_edges(tiles, texts))
    long_lists = postings.filter(F.col("blocks") > 1).drop("blocks")
    if long_lists.isEmpty():
        return [components]

    # Second pass: in multi-block lists, compare documents not yet connected with all the others.
    long_lists = stored(map_nodes_to_components(long_lists, "component", components))
    texts = stored(
        texts.join(long_lists.select("key").hint("shuffle_hash"), "key", "left_semi")
    )
    extra_edges = stored(
        find_edges(
            _build_block_pairs(_prune_entries(long_lists, texts, similarity)), texts
        )
    )
    return (
        [components]
        if extra_edges.isEmpty()
        else [components, connected_components(extra_edges)]
    )


def _count_blocks(name: str, condition: Column | bool = True) -> Column:
    """Return an aggregate for the number of blocks needed by postings matching ``condition``."""
    sizes = F.when(F.lit(condition), F.col("n_shingles"))
    num_blocks = F.greatest(
        F.count(sizes) / BLOCK_DOCUMENTS, F.sum(sizes) / BLOCK_SHINGLES
    )
    return F.least(F.ceil(num_blocks), F.count(sizes)).alias(name)


def _build_posting_lists(
    classes: DataFrame, similarity: SimilarityConfig
) -> tuple[DataFrame, DataFrame]:
    """Index each class under its rarest hashes, one more than a near-duplicate can be missing.

    Hashes that occur in the same documents share a posting list, identified by the XOR of those
    documents' keys. Hashes unique to a document are therefore counted under its own key. Returns
    the sketches with few enough unique hashes to have a match, and the postings.
    """
    hashes = classes.select("key", F.explode("sketch").alias("value"))
    inverted_index = stored(
        hashes.groupBy("value")
        .agg(F.count("*").alias("holders"), F.bit_xor("key").alias("list"))
        .groupBy("holders", "list")
        .agg(F.count("*").alias("weight"), F.min("value").alias("value"))
    )
    unique_counts = inverted_index.filter(F.col("holders") == 1)
    unique_counts = unique_counts.select(
        F.col("list").alias("key"), F.col("weight").alias("unshared")
    )

    # A set this small fits entirely in its sketch, as does any near-duplicate, so this is exact.
    is_exact = F.col("n_shingles") <= similarity.threshold * similarity.sketch_size
    min_estimate = F.when(is_exact, similarity.threshold).otherwise(
        similarity.least_estimate()
    )
    max_missing = F.floor(
        (1 - min_estimate) * F.least("n_shingles", F.lit(similarity.sketch_size)) + 1e-6
    )
    prefix_window = Window.partitionBy("key").orderBy("holders", "list")
    prefix_window = prefix_window.rowsBetween(Window.unboundedPreceding, -1)
    sketches = stored(
        classes.select("key", "n_shingles", "sketch")
        .join(unique_counts, "key", "left")
        .fillna(0, "unshared")
        .filter(F.col("unshared") <= max_missing)
    )
    return sketches.drop("unshared"), stored(
        sketches.select(
            "key", "n_shingles", "unshared", F.explode("sketch").alias("value")
        )
        .join(inverted_index.filter(F.col("holders") > 1), "value")
        .select(
            "list",
            "key",
            "n_shingles",
            (
                F.col("unshared") + F.zeroifnull(F.sum("weight").over(prefix_window))
            ).alias("position"),
            F.collect_list("list").over(prefix_window).alias("earlier"),
        )
        .filter(F.col("position") <= max_missing)
    )


def _prune_entries(
    postings: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Drop postings that cannot match and flag those ``outside`` their list's largest component.

    Shingles unique to one listed document cannot be in an intersection. Counting them on the full
    sets rules out most documents that are in a long posting list only because of boilerplate.
    """
    full_set_config = SimilarityConfig(
        shingle_words=similarity.shingle_words, sketch_size=2**31
    )
    unique_counts = (
        texts.select(
            "key", make_text_udf(full_set_config.sketch, SKETCH)("text").alias("set")
        )
        .select("key", F.explode("set.sketch").alias("shingle"))
        .groupBy("shingle")
        .agg(F.count("*").alias("holders"), F.min("key").alias("key"))
        .filter(F.col("holders") == 1)
        .groupBy("key")
        .agg(F.count("*").alias("unshared"))
    )
    component_stats = postings.groupBy("list", "component").agg(
        F.count("*").alias("members"), F.min("n_shingles").alias("smallest")
    )
    list_stats = component_stats.groupBy("list").agg(
        F.max_by("component", "members").alias("largest"),
        F.min("smallest").alias("smallest"),
    )
    size = F.col("n_shingles")
    threshold = similarity.threshold
    min_overlap = (
        threshold / (1 + threshold) * (size + F.greatest("smallest", threshold * size))
    )
    return stored(
        postings.join(stored(list_stats), "list")
        .join(unique_counts, "key", "left")
        .filter(size - F.zeroifnull("unshared") >= F.floor(min_overlap))
        .withColumn("outside", F.col("component") != F.col("largest"))
    )


def _build_block_pairs(postings: DataFrame) -> DataFrame:
    """Pair each block outside a posting list's largest component with every block of that list."""
    is_outside = F.col("outside")
    n_outer = F.col("outer")
    n_inner = F.col("inner")
    block_counts = postings.groupBy("list").agg(
        _count_blocks("outer", is_outside), _count_blocks("inner", ~is_outside)
    )
    block_id = F.when(is_outside, F.pmod("key", n_outer)).otherwise(
        n_outer + F.pmod("key", n_inner)
    )
    paired_blocks = F.sequence(
        F.lit(0), F.when(is_outside, n_outer + n_inner).otherwise(n_outer) - 1
    )
    return (
        postings.join(stored(block_counts.filter(n_outer > 0)), "list")
        .withColumn("other", F.explode(paired_blocks))
        .withColumn(
            "tile",
            F.xxhash64(
                "list", F.least(block_id, "other"), F.greatest(block_id, "other")
            ),
        )
    )


# Job entry points.


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and ``kept`` flag at a threshold of 0.85.

    Here ``kept`` depends only on the id, so all rows with their group's smallest id are kept.
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    groups = find_near_duplicate_groups(docs, SimilarityConfig(0.85))
    return groups.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def main(data_dir: str, output_dir: str) -> None:
    """Write the near-duplicate groups as Parquet to ``output_dir``, which must not exist."""
    spark = (
        SparkSession.builder.appName("near-duplicates")
        .config(map=SETTINGS)
        .getOrCreate()
    )
    near_duplicate_components(spark, data_dir).write.parquet(output_dir)


if __name__ == "__main__":
    main(*sys.argv[1:])
