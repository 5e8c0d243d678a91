"""Connected components by randomised contraction (after Bögeholz, Brand and Todor, ICDE 2020).

Each task runs union-find on the edges in its partition. Every node is then labelled with the
lowest-hash node that any task connected it to, and nodes with the same label are merged. Reseeding
the hash in each iteration shrinks any graph by a constant fraction, however its edges are
partitioned, so even a long chain needs only O(log n) iterations, each smaller than the last. The
final iteration runs once the remaining edges fit in a single task.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelworks.workspace import stored

TASK_LINKS = 1_000_000


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    without_self_loops = edges.filter(F.col("a") != F.col("b"))
    endpoints = F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    return stored(without_self_loops.select(*endpoints).distinct())


def _propose_labels(edges: DataFrame, seed: int) -> DataFrame:
    """Propose node labels per partition. Each task holds one file split of ``edges`` in memory."""

    def label_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffered = list(batches)
        if not buffered:
            return
        a, b, *hashes = (
            column.to_numpy() for column in pa.Table.from_batches(buffered).columns
        )
        nodes, first_index, endpoints = np.unique(
            np.append(a, b), return_index=True, return_inverse=True
        )
        hash_order = np.argsort(np.append(*hashes)[first_index])
        endpoints = np.argsort(hash_order)[endpoints].reshape(2, -1)
        root = np.arange(len(nodes))
        while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
            np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
            while (root != root[root]).any():
                root = root[root]
            endpoints = root[endpoints]
        yield pa.record_batch(
            {"node": nodes[hash_order], "offer": nodes[hash_order][root]}
        )

    return edges.select(
        "a", "b", *(F.xxhash64(name, F.lit(seed)) for name in "ab")
    ).mapInArrow(label_partition, "node bigint, offer bigint")


def _merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    best_label = F.min_by("offer", F.xxhash64("offer", F.lit(seed)))
    return stored(
        _propose_labels(edges, seed).groupBy("node").agg(best_label.alias("component"))
    )


def map_nodes_to_components(
    df: DataFrame, column: str, components: DataFrame
) -> DataFrame:
    """Replace each node in ``column`` with its component id; isolated nodes keep their own id."""
    mapping = components.select(
        F.col("node").alias(column), F.col("component").alias("_merged")
    )
    joined = df.join(mapping, column, "left")
    return joined.withColumn(column, F.coalesce("_merged", column)).drop("_merged")


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node, component`` for every node connected to another by the edges ``(a, b)``.

    Node ids are longs, and each component is identified by one of its node ids.
    """
    active_edges = _deduplicate_edges(edges)
    contractions = []
    while active_edges.count() > TASK_LINKS:
        mapping = _merge_targets(active_edges, seed=len(contractions))
        contractions.append(mapping)
        active_edges = _deduplicate_edges(
            map_nodes_to_components(
                map_nodes_to_components(active_edges, "a", mapping), "b", mapping
            )
        )
    components = stored(
        _propose_labels(active_edges.coalesce(1), len(contractions)).toDF(
            "node", "component"
        )
    )
    for mapping in reversed(contractions):
        components = map_nodes_to_components(mapping, "component", components)
    return components.select("node", "component")
