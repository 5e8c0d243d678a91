"""Approximate nearest neighbour search by inner product, using robust-pruned graphs.

Vectors are hash-partitioned by id into shards of bounded size, so clusters of similar vectors are
spread across all shards. Each shard is indexed as a directed graph (Subramanya et al., NeurIPS
2019): a greedy search finds candidate neighbours for each new vector, and relaxed distance pruning
keeps those in diverse directions. Query blocks are replicated to every shard, where a beam search
traverses the graph. The candidates are rescored exactly, and Spark merges the per-shard top k.

*Embeddings* are a DataFrame with a long ``vec_id`` and an array ``embedding``.
"""

import math
import sys
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parcelworks.llm.texts import sizes_to_offsets, to_list_array, mix64
from parcelworks.llm.vectors import as_lists, as_matrix, is_valid_vector
from parcelworks.workspace import SETTINGS, stored

# Number of searches per batch, and number of nodes each search expands per step.
_LANES, _STRIDE = 128, 4
# Each insertion round grows the graph by this fraction.
_GROWTH_RATE = 0.4
_NO_NODE = np.iinfo(np.int64).max


def _pack_beam_entries(scores: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    """Pack scores and nodes into integers that sort best first; bit 0 is the expanded flag."""
    bits = (-scores).view(np.int32)
    return (bits ^ (bits >> 31 & 0x7FFFFFFF)).astype(np.int64) << 32 | nodes << 1


def beam_search(
    points: np.ndarray,
    edges: np.ndarray,
    entry_nodes: np.ndarray,
    queries: np.ndarray,
    beam_width: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Expand each query's ``beam_width`` best nodes until no unexpanded node is left in its beam.

    Returns the final beams, best first, and the expanded nodes, both padded with -1.
    """
    query_indices = np.arange(len(queries))[:, None]
    seen = np.zeros((len(queries), len(points)), bool)
    seen[:, entry_nodes] = True
    beam = np.sort(_pack_beam_entries(queries @ points[entry_nodes].T, entry_nodes))[
        :, :beam_width
    ]
    expanded = []
    while True:
        positions = (beam & 1).astype(bool).argsort(kind="stable")[:, :_STRIDE]
        selected = beam[query_indices, positions]
        if (selected & 1).all():
            return beam.astype(np.int32) >> 1, np.hstack(expanded)
        beam[query_indices, positions] = selected | 1
        expanded.append(np.where(selected & 1, -1, selected.astype(np.int32) >> 1))
        # A query with nothing left to expand reuses its best node, whose neighbours are all seen.
        frontier = np.where(selected & 1, beam[:, :1], selected).astype(np.int32) >> 1
        neighbours = np.sort(edges[frontier].reshape(len(queries), -1))
        flat_indices = query_indices * len(points) + neighbours
        is_seen = seen.take(flat_indices)
        is_seen[:, 1:] |= neighbours[:, 1:] == neighbours[:, :-1]
        seen.put(flat_indices, True)
        scores = (points.take(neighbours, axis=0) @ queries[:, :, None])[:, :, 0]
        candidates = np.where(is_seen, _NO_NODE, _pack_beam_entries(scores, neighbours))
        beam = np.sort(np.hstack([beam, candidates]))[:, :beam_width]


def robust_prune(
    points: np.ndarray,
    nodes: np.ndarray,
    candidates: np.ndarray,
    degree: int,
    alpha: float,
) -> np.ndarray:
    """Select each node's neighbours from its distinct ``candidates``, nearest first.

    A candidate is pruned if a selected neighbour is ``alpha`` times closer to it than the node is.
    Unused slots in the result are padded with self-loops, as in the graph's adjacency lists.
    """
    self_ids = nodes[:, None]
    candidates = np.where(candidates < 0, self_ids, candidates)
    offsets = points.take(candidates, axis=0) - points[self_ids]
    sq_distances = np.einsum("ncd,ncd->nc", offsets, offsets)
    # Expanded form of the pruning condition alpha^2 |a - b|^2 <= |b|^2.
    limits = sq_distances[:, :, None] / 2 + sq_distances[:, None, :] * np.float32(
        (1 - alpha**-2) / 2
    )
    not_pruned = offsets @ offsets.transpose(0, 2, 1).copy() < limits

    node_indices = np.arange(len(nodes))
    is_eligible = candidates != self_ids
    order = sq_distances.argsort()
    is_selected = np.zeros(candidates.shape, bool)
    for rank, nearest in enumerate(order.T):
        is_selected[:, rank] = is_eligible[node_indices, nearest]
        is_eligible &= not_pruned[node_indices, nearest] | ~is_selected[:, rank, None]
    positions = is_selected.cumsum(axis=1) - 1
    rows, ranks = np.nonzero(is_selected & (positions < degree))
    neighbours = np.repeat(self_ids, degree, axis=1)
    neighbours[rows, positions[rows, ranks]] = candidates[rows, order[rows, ranks]]
    return neighbours


def _split_into_batches(rows: np.ndarray) -> list[np.ndarray]:
    return [rows[start : start + _LANES] for start in range(0, len(rows), _LANES)]


def _to_directions_and_norms(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return unit vectors, and norms relative to the median norm, clipped to fit in float32."""
    max_abs = np.abs(vectors).max(axis=1, keepdims=True).astype(np.float64)
    scaled_norms = np.linalg.norm(vectors / max_abs, axis=1, keepdims=True)
    log_norms = np.log(max_abs) + np.log(scaled_norms)
    relative_norms = np.exp((log_norms - np.median(log_norms)).clip(-30, 30))
    return (vectors / max_abs / scaled_norms).astype(np.float32), relative_norms.astype(
        np.float32
    )


@dataclass(frozen=True)
class IndexConfig:
    """Index build settings. Each shard has about ``shard_rows`` vectors and is held by one task.

    A node has at most ``degree`` edges, with candidates found by a search of width ``beam``. An
    ``alpha`` above 1 relaxes pruning, which keeps more edges and shortens search paths.
    """

    degree: int = 32
    beam: int = 32
    alpha: float = 1.2
    shard_rows: int = 8192

    def link(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Insert distinct vectors in growing batches; return the edges and an entry node mask.

        Distances are computed after inversion in the unit sphere, under which the vectors with the
        largest inner products are neighbours regardless of their norms (Zhou et al., NeurIPS 2019).
        """
        points = np.divide(*_to_directions_and_norms(vectors))
        # Add a dimension so that maximising the inner product minimises the distance.
        aug_points = np.column_stack([points, -(points**2).sum(axis=1) / 2])
        aug_queries = np.column_stack([points, np.ones(len(points), np.float32)])
        all_nodes = np.arange(len(points), dtype=np.int32)
        edges = np.repeat(all_nodes[:, None], self.degree, axis=1)
        entry_nodes = all_nodes[: self.degree]
        edges[entry_nodes] = self._prune(
            points, entry_nodes, np.tile(entry_nodes, (len(entry_nodes), 1))
        )
        graph_size = len(entry_nodes)
        while len(
            new_nodes := all_nodes[
                graph_size : math.ceil(graph_size * (1 + _GROWTH_RATE))
            ]
        ):
            for nodes in _split_into_batches(new_nodes):
                _, expanded = beam_search(
                    aug_points[:graph_size],
                    edges,
                    entry_nodes,
                    aug_queries[nodes],
                    self.beam,
                )
                edges[nodes] = self._prune(points, nodes, expanded)
            self._link_back(points, edges, new_nodes)
            graph_size += len(new_nodes)
        return edges, (all_nodes < len(entry_nodes)) | ~_find_reachable_nodes(
            edges, entry_nodes
        )

    def _prune(
        self, points: np.ndarray, nodes: np.ndarray, candidates: np.ndarray
    ) -> np.ndarray:
        return robust_prune(points, nodes, candidates, self.degree, self.alpha)

    def _link_back(
        self, points: np.ndarray, edges: np.ndarray, new_nodes: np.ndarray
    ) -> None:
        """Add reverse edges to ``new_nodes``, pruning after each ``degree`` candidates per node."""
        targets = edges[new_nodes].ravel()
        sources = np.repeat(new_nodes, self.degree)
        targets, sources = targets[targets != sources], sources[targets != sources]
        sources = sources[targets.argsort(kind="stable")]
        counts = np.bincount(targets)
        starts = sizes_to_offsets(counts)
        nodes_by_count = counts.argsort(kind="stable")
        for offset in range(0, counts.max(initial=0), self.degree):
            for nodes in _split_into_batches(
                nodes_by_count[counts[nodes_by_count] > offset]
            ):
                positions = np.arange(
                    offset, min(offset + self.degree, counts[nodes[-1]])
                )
                candidates = sources.take(starts[nodes, None] + positions, mode="clip")
                candidates[positions >= counts[nodes, None]] = -1
                edges[nodes] = self._prune(
                    points, nodes, np.hstack([edges[nodes], candidates])
                )

    def index_shard(self, rows: pa.Table) -> pa.Table:
        """Build a shard's graph. Duplicate vectors share a node to avoid isolated cliques."""
        rows = rows.sort_by("vec_id")
        ids = rows["vec_id"].to_numpy()
        vectors = as_matrix(rows["embedding"])
        vector_bytes = vectors.view(f"V{vectors[0].nbytes}").ravel()
        _, unique_indices, inverse_indices = np.unique(
            vector_bytes, return_index=True, return_inverse=True
        )
        permutation = mix64(ids[unique_indices].view(np.uint64)).argsort()
        unique_indices = unique_indices[permutation]
        nodes = permutation.argsort()[inverse_indices]
        edges, is_entry = self.link(vectors[unique_indices])
        node_rows = rows.select(["dimensions", "shard", "embedding"]).take(
            unique_indices
        )
        return pa.table(
            dict(zip(node_rows.column_names, node_rows.columns))
            | {
                "node": np.arange(len(unique_indices), dtype=np.int32),
                "vec_ids": to_list_array(
                    sizes_to_offsets(np.bincount(nodes)),
                    ids[nodes.argsort(kind="stable")],
                ),
                "edges": as_lists(edges),
                "is_entry": is_entry,
            }
        )


def _find_reachable_nodes(edges: np.ndarray, entry_nodes: np.ndarray) -> np.ndarray:
    visited = np.zeros(len(edges), bool)
    frontier = entry_nodes
    while len(frontier):
        visited[frontier] = True
        is_neighbour = np.bincount(edges[frontier].ravel(), minlength=len(edges)) > 0
        frontier = np.flatnonzero(is_neighbour & ~visited)
    return visited


@dataclass(frozen=True)
class SearchConfig:
    """Search settings: the number of neighbours ``k`` and the per-shard ``beam`` width.

    Each task processes about ``block_rows`` queries. ``skip_own_id`` excludes the vector with the
    same id as the query. An ``exhaustive`` search uses every node as an entry node, so it is exact.
    """

    k: int = 20
    beam: int = 128
    block_rows: int = 65_536
    skip_own_id: bool = True
    exhaustive: bool = False

    def in_shard(self, nodes: pa.Table, queries: pa.Table) -> pa.Table:
        """Search one shard and return the top ``k`` ``query_id, vec_id, score`` rows per query."""
        schema = pa.schema(
            {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
        )
        if not (len(nodes) and len(queries)):
            return schema.empty_table()
        nodes = nodes.sort_by("node")
        vectors = as_matrix(nodes["embedding"])
        edges = as_matrix(nodes["edges"])
        points = np.multiply(*_to_directions_and_norms(vectors))
        node_vec_ids = nodes["vec_ids"].combine_chunks()
        entry_nodes = np.flatnonzero(nodes["is_entry"].to_numpy() | self.exhaustive)
        query_ids = queries["vec_id"].to_numpy()
        query_vectors = as_matrix(queries["embedding"])
        directions = _to_directions_and_norms(query_vectors)[0]
        beam_width = max(self.beam, 2 * self.k)
        results = []
        for batch_indices in _split_into_batches(np.arange(len(queries))):
            beams, _ = beam_search(
                points, edges, entry_nodes, directions[batch_indices], beam_width
            )
            # Rescore 2 * k candidates so that float32 rounding does not decide the top-k cutoff.
            rows, positions = np.nonzero(beams[:, : 2 * self.k] >= 0)
            query_indices = batch_indices[rows]
            hits = beams[rows, positions]
            # cumsum fixes the summation order, so equal vectors score the same in every shard.
            scores = (
                query_vectors[query_indices].astype(np.float64) * vectors[hits]
            ).cumsum(axis=1)[:, -1]
            top_k = self._best(query_ids[query_indices], hits, scores, node_vec_ids)
            results.append(pa.record_batch(top_k, schema))
        return pa.Table.from_batches(results)

    def _best(
        self,
        query_ids: np.ndarray,
        hits: np.ndarray,
        scores: np.ndarray,
        node_vec_ids: pa.ListArray,
    ) -> list[np.ndarray]:
        """Return the top ``k`` vectors per query. Only a node's smallest ids can qualify."""
        starts = node_vec_ids.offsets.to_numpy()
        sizes = np.minimum(starts[hits + 1] - starts[hits], self.k + 1)
        positions = np.arange(sizes.sum()) + np.repeat(
            starts[hits] - sizes_to_offsets(sizes)[:-1], sizes
        )
        vec_ids = node_vec_ids.values.to_numpy()[positions]
        query_ids, scores = np.repeat(query_ids, sizes), np.repeat(scores, sizes)
        order = np.lexsort([vec_ids, -scores, query_ids])
        if self.skip_own_id:
            order = order[vec_ids[order] != query_ids[order]]
        ranks = np.arange(len(order)) - query_ids[order].searchsorted(query_ids[order])
        return [
            column[order[ranks < self.k]] for column in (query_ids, vec_ids, scores)
        ]


def _prepare_vectors(embeddings: DataFrame) -> DataFrame:
    """Filter to valid non-zero vectors, deduplicate by id and add a ``dimensions`` column."""
    is_float32 = embeddings.select("embedding").dtypes[0][1] == "array<float>"
    vector = embeddings["embedding"].cast(
        "array<float>" if is_float32 else "array<double>"
    )
    is_zero = (F.array_min(vector) == 0) & (F.array_max(vector) == 0)
    return (
        embeddings.filter(
            embeddings["vec_id"].isNotNull() & is_valid_vector(vector) & ~is_zero
        )
        .groupBy(embeddings["vec_id"].cast("long").alias("vec_id"))
        .agg(F.min(vector).alias("embedding"))
        .withColumn("dimensions", F.size("embedding"))
    )


def _num_partitions(rows_per_partition: int) -> Column:
    return F.ceil(F.count("*") / rows_per_partition).cast("int")


def _hash_partition_id(num_partitions_col: str) -> Column:
    return F.pmod(F.xxhash64("vec_id"), F.col(num_partitions_col)).cast("int")


def _explode_partition_ids(num_partitions_col: str) -> Column:
    return F.explode(F.sequence(F.lit(0), F.col(num_partitions_col) - 1))


def build_index(
    embeddings: DataFrame, config: IndexConfig = IndexConfig()
) -> DataFrame:
    """Index all vectors as ``dimensions, shard, embedding, node, vec_ids, edges, is_entry``.

    Materialise the result before searching it. Every node is reachable from its shard's entry nodes.

    Rows are dropped if the id is null, or if the vector is null, empty, zero or has a null or
    non-finite component. Rows are deduplicated by id, keeping the smallest vector. Vectors of
    different dimensions are sharded separately. Other columns are ignored regardless of name, and
    empty input returns no rows.
    """
    vectors = stored(_prepare_vectors(embeddings))
    shard_counts = vectors.groupBy("dimensions").agg(
        _num_partitions(config.shard_rows).alias("shards")
    )
    schema = (
        f"dimensions int, shard int, embedding {dict(vectors.dtypes)['embedding']}, "
        "node int, vec_ids array<long>, edges array<int>, is_entry boolean"
    )
    sharded = vectors.join(stored(shard_counts), "dimensions").withColumn(
        "shard", _hash_partition_id("shards")
    )
    shards = sharded.groupBy("dimensions", "shard")
    return shards.applyInArrow(lambda rows: config.index_shard(rows), schema)


def search_index(
    index: DataFrame, queries: DataFrame, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Return ``query_id, rank, vec_id, score`` for the ``k`` nearest vectors found per query.

    ``score`` is the inner product of the original vectors in double precision. Ranks start at 1,
    with ties broken by ascending ``vec_id``. A query only matches vectors of the same dimension,
    and returns all of them if there are fewer than ``k``. ``queries`` are embeddings, filtered and
    deduplicated as in ``build_index``. An empty index or query set returns no rows.
    """
    queries = stored(_prepare_vectors(queries))
    shard_counts = index.groupBy("dimensions").agg((F.max("shard") + 1).alias("shards"))
    block_counts = queries.groupBy("dimensions").agg(
        _num_partitions(config.block_rows).alias("blocks")
    )
    partition_counts = stored(shard_counts.join(block_counts, "dimensions"))
    group_keys = ["dimensions", "shard", "block"]
    graphs = index.join(partition_counts, "dimensions").withColumn(
        "block", _explode_partition_ids("blocks")
    )
    query_blocks = queries.join(partition_counts, "dimensions").withColumn(
        "block", _hash_partition_id("blocks")
    )
    query_blocks = query_blocks.withColumn("shard", _explode_partition_ids("shards"))
    graphs, query_blocks = (
        df.drop("shards", "blocks").groupBy(group_keys) for df in (graphs, query_blocks)
    )
    candidates = graphs.cogroup(query_blocks).applyInArrow(
        lambda nodes, block: config.in_shard(nodes, block),
        "query_id long, vec_id long, score double",
    )
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = candidates.withColumn("rank", F.row_number().over(rank_window))
    return ranked.filter(F.col("rank") <= config.k).select(
        "query_id", "rank", "vec_id", "score"
    )


def measure_recall(
    index: DataFrame, queries: DataFrame, config: SearchConfig = SearchConfig()
) -> float | None:
    """Return recall against an exhaustive search, or None if the queries have no true neighbours.

    The ground truth scans all vectors for each query, so use a small sample to tune ``beam``.
    """
    retrieved, ground_truth = (
        search_index(index, queries, search_config).select("query_id", "vec_id")
        for search_config in (config, replace(config, exhaustive=True))
    )
    joined = ground_truth.join(
        retrieved.withColumn("is_found", F.lit(1)), ground_truth.columns, "left"
    )
    return joined.agg(F.avg(F.zeroifnull("is_found"))).first()[0]


# Job entry points.


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 nearest other vectors for each vector whose id is divisible by 20."""
    embeddings = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    queries = embeddings.filter(F.col("vec_id") % 20 == 0)
    return search_index(stored(build_index(embeddings)), queries)


def main(data_dir: str, output_dir: str) -> None:
    """Write the nearest neighbours as Parquet to ``output_dir``, which must not exist."""
    spark = (
        SparkSession.builder.appName("nearest-neighbours")
        .config(map=SETTINGS)
        .getOrCreate()
    )
    nearest_embeddings(spark, data_dir).write.parquet(output_dir)


if __name__ == "__main__":
    main(*sys.argv[1:])
