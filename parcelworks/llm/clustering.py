"""Deterministic k-means over embeddings, using a cheap lower bound to prune distance computations.

Vectors are quantized to integers, so sums and distances are exact and the result is independent of
partitioning and task retries. Each vector is projected once onto the dataset's principal axes
(PCA), and its leading coordinates and residual norm are materialized. For a centroid projected in
the same way,

    |leading - leading'|^2 + (residual - residual')^2 <= |point - centroid|^2

by the triangle inequality. A centroid can only be nearest if its bound does not exceed the distance
to the centroid with the lowest bound, and these candidates are verified in integer arithmetic. Each
pass emits one partial sum per task and centroid, so skewed cluster sizes are not a problem.

*Embeddings* are a DataFrame with a long ``vec_id`` and an array ``embedding``.
"""

import sys
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelworks.llm.vectors import as_lists, as_matrix, is_valid_vector
from parcelworks.workspace import SETTINGS, stored

ROTATED_SCHEMA = "vec_id long, point array<long>, leading array<float>, residual float"
ASSIGNMENT_SCHEMA = "vec_id long, cluster int, distance long, n_verified int"

# Maximum number of array elements per block, to limit memory use in each task.
_BLOCK_CELLS = 2**22
# Safety margin, relative to the squared norms, that far exceeds a bound's float32 rounding error.
_ROUNDING_TOLERANCE = 1e-5


@dataclass(frozen=True)
class KMeans:
    """K-means parameters: ``k`` clusters, ``rounds`` iterations, vectors of size ``dimensions``.

    Each component x is quantized to ``floor(scale * x)``. The retained principal axes explain
    ``variance_share`` of the variance, which affects performance but never the result.
    """

    k: int = 16
    rounds: int = 3
    dimensions: int = 64
    scale: int = 64
    seed: int = 1
    variance_share: float = 0.9


@dataclass(frozen=True)
class Rotation:
    """A PCA projection with principal ``axes`` as columns, centred on the mean ``origin + shift``.

    The integer ``origin`` is subtracted before converting to float, so large offsets lose no precision.
    """

    origin: np.ndarray
    shift: np.ndarray
    axes: np.ndarray

    def apply(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Project the points and return their leading coordinates and residual norms."""
        centred = (points - self.origin) - self.shift
        leading = centred @ self.axes
        residual = np.linalg.norm(centred - leading @ self.axes.T, axis=1)
        return leading.astype(np.float32), residual.astype(np.float32)


def lower_bounds(sketches: np.ndarray, centroid_sketches: np.ndarray) -> np.ndarray:
    """Compute squared-distance lower bounds from sketches (leading coordinates, residual norm)."""
    sketches = sketches.astype(float)
    centroid_sketches = centroid_sketches.astype(float)
    squared_norms = (sketches**2).sum(axis=1)[:, None] + (centroid_sketches**2).sum(
        axis=1
    )
    return (
        squared_norms * (1 - _ROUNDING_TOLERANCE) - 2 * sketches @ centroid_sketches.T
    )


def nearest_centroids(
    batch: pa.RecordBatch, centroids: np.ndarray, rotation: Rotation
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each rotated row's nearest centroid, squared distance and verified candidate count."""
    points = as_matrix(batch["point"])
    row_indices = np.arange(len(batch))
    sketches = np.column_stack(
        [as_matrix(batch["leading"]), batch["residual"].to_numpy()]
    )
    bounds = lower_bounds(sketches, np.column_stack(rotation.apply(centroids)))
    distances = np.full(bounds.shape, np.iinfo(np.int64).max)

    def fill_exact_distances(
        point_indices: np.ndarray, cluster_ids: np.ndarray
    ) -> None:
        deltas = points[point_indices] - centroids[cluster_ids]
        distances[point_indices, cluster_ids] = np.einsum("nd,nd->n", deltas, deltas)

    best_candidates = bounds.argmin(axis=1)
    fill_exact_distances(row_indices, best_candidates)
    is_candidate = bounds <= distances[row_indices, best_candidates, None]
    is_candidate[row_indices, best_candidates] = False
    fill_exact_distances(*np.nonzero(is_candidate))
    return distances.argmin(axis=1), distances.min(axis=1), 1 + is_candidate.sum(axis=1)


def _iter_blocks(
    batches: Iterator[pa.RecordBatch], cells_per_row: int
) -> Iterator[pa.RecordBatch]:
    block_size = max(_BLOCK_CELLS // cells_per_row, 1)
    return (
        batch.slice(offset, block_size)
        for batch in batches
        for offset in range(0, len(batch), block_size)
    )


def _sum_over_blocks(
    df: DataFrame,
    block_fn: Callable[[pa.RecordBatch], np.ndarray],
    sql_type: str,
    cells_per_row: int,
) -> list:
    """Apply ``block_fn`` to each block and sum element-wise, first per task, then across tasks."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = reduce(np.add, map(block_fn, _iter_blocks(batches, cells_per_row)), 0)
        if np.ndim(sums):
            yield pa.record_batch({"cell": np.arange(sums.size), "part": sums.ravel()})

    partial_sum = F.col("part").cast(
        "decimal(28, 0)" if sql_type == "long" else sql_type
    )
    totals = (
        df.mapInArrow(sum_partition, f"cell long, part {sql_type}")
        .groupBy("cell")
        .agg(F.sum(partial_sum))
    )
    return [value for _, value in sorted(totals.collect())]


def _quantize_embeddings(embeddings: DataFrame, model: KMeans) -> DataFrame:
    vector = embeddings["embedding"].cast("array<double>")
    point = F.transform(vector, lambda component: F.floor(model.scale * component))
    valid_embeddings = embeddings.filter(
        (F.size(vector) == model.dimensions) & is_valid_vector(vector)
    )
    return valid_embeddings.select(
        embeddings["vec_id"].cast("long").alias("vec_id"), point.alias("point")
    )


def _init_centroids(points: DataFrame, model: KMeans) -> np.ndarray:
    sample_key = F.sha2(
        F.concat(F.lit(f"{model.seed}:"), F.col("vec_id").cast("string")), 256
    )
    sample = (
        points.withColumn("lot", sample_key)
        .orderBy(F.asc_nulls_last("lot"), "point")
        .take(model.k)
    )
    return np.array([row.point for row in sample], np.int64).reshape(
        -1, model.dimensions
    )


def fit_rotation(
    points: DataFrame, origin: np.ndarray, variance_share: float
) -> Rotation:
    """Find the principal axes of all points from their second moments, in one pass."""
    # Within this squared radius of the origin, every pairwise squared distance fits in a long.
    max_squared_radius = 2.0**61 * (1 - _ROUNDING_TOLERANCE)

    def compute_moments(batch: pa.RecordBatch) -> np.ndarray:
        block = as_matrix(batch["point"])
        if (
            ((block.astype(float) - origin) ** 2).sum(axis=1) > max_squared_radius
        ).any():
            raise OverflowError(
                "squared distances would not fit 64 bits; use a smaller scale"
            )
        augmented = np.column_stack([np.ones(len(block)), block - origin])
        return augmented.T @ augmented

    n_cols = len(origin) + 1
    sums = np.reshape(
        _sum_over_blocks(points.select("point"), compute_moments, "double", n_cols),
        (n_cols, n_cols),
    )
    means = sums / sums[0, 0]
    variances, axes = np.linalg.eigh(
        means[1:, 1:] - np.outer(means[0, 1:], means[0, 1:])
    )
    cumulative_variance = variances[::-1].clip(0).cumsum()
    n_axes = 1 + cumulative_variance.searchsorted(
        variance_share * cumulative_variance[-1]
    )
    return Rotation(origin, means[0, 1:], axes[:, ::-1][:, :n_axes].copy())


def _rotate_points(points: DataFrame, rotation: Rotation) -> DataFrame:
    def rotate_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _iter_blocks(batches, len(rotation.origin)):
            leading, residual = rotation.apply(as_matrix(batch["point"]))
            batch = batch.append_column("leading", as_lists(leading))
            yield batch.append_column("residual", pa.array(residual))

    return points.mapInArrow(rotate_partition, ROTATED_SCHEMA)


def _update_centroids(
    rotated: DataFrame, centroids: np.ndarray, rotation: Rotation
) -> np.ndarray:
    """Move each centroid to the exact floor of its cluster mean; empty clusters are unchanged."""

    def compute_cluster_stats(batch: pa.RecordBatch) -> np.ndarray:
        cluster_ids, *_ = nearest_centroids(batch, centroids, rotation)
        delta_sums = np.zeros_like(centroids)
        np.add.at(
            delta_sums, cluster_ids, as_matrix(batch["point"]) - centroids[cluster_ids]
        )
        return np.column_stack(
            [np.bincount(cluster_ids, minlength=len(centroids)), delta_sums]
        )

    flat_totals = _sum_over_blocks(
        rotated.drop("vec_id"), compute_cluster_stats, "long", centroids.size
    )
    totals = np.array([int(value) for value in flat_totals], object).reshape(
        len(centroids), -1
    )
    return centroids + (totals[:, 1:] // np.maximum(totals[:, :1], 1)).astype(np.int64)


def _assign_clusters(
    rotated: DataFrame, centroids: np.ndarray, rotation: Rotation
) -> DataFrame:
    def assign_points(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _iter_blocks(batches, centroids.size):
            cluster_ids, distances, n_verified = nearest_centroids(
                batch, centroids, rotation
            )
            yield pa.record_batch(
                {
                    "vec_id": batch["vec_id"],
                    "cluster": cluster_ids.astype(np.int32),
                    "distance": distances,
                    "n_verified": n_verified.astype(np.int32),
                }
            )

    return rotated.mapInArrow(assign_points, ASSIGNMENT_SCHEMA)


@dataclass(frozen=True)
class Clustering:
    """K-means result: the final integer ``centroids`` and one ``assignments`` row per vector.

    Each assignment has ``vec_id``, ``cluster``, the squared ``distance`` and ``n_verified``, the
    number of centroids not pruned by the lower bound.
    """

    centroids: np.ndarray
    assignments: DataFrame

    def clusters(self) -> DataFrame:
        """Return ``size, cluster_inertia, centroid`` for each non-empty cluster."""
        cluster_ids = np.arange(len(self.centroids), dtype=np.int32)
        centroids = self.assignments.sparkSession.createDataFrame(
            pa.table({"cluster": cluster_ids, "centroid": as_lists(self.centroids)})
        )
        inertia = F.sum(F.col("distance").cast("decimal(28, 0)")).alias(
            "cluster_inertia"
        )
        totals = self.assignments.groupBy("cluster").agg(
            F.count("*").alias("size"), inertia
        )
        return totals.join(centroids, "cluster")


def cluster_embeddings(embeddings: DataFrame, model: KMeans = KMeans()) -> Clustering:
    """Cluster all vectors that have exactly ``dimensions`` components, all non-null and finite.

    The initial centroids are the (up to) ``k`` vectors with the smallest SHA-256 of
    ``<seed>:<vec_id>``; null ids sort last, and duplicate ids are ordered by ascending vector. Each
    iteration assigns all vectors and updates the centroids, and a final pass reassigns the vectors.
    Ties go to the lowest cluster id. Duplicate rows and rows with a null id are included. Other
    columns are ignored regardless of their names, and empty input yields no centroids and no rows.
    The job fails if points are so far apart that a squared distance could overflow 64 bits.
    """
    points = stored(_quantize_embeddings(embeddings, model))
    centroids = _init_centroids(points, model)
    if not len(centroids):
        return Clustering(
            centroids, embeddings.sparkSession.createDataFrame([], ASSIGNMENT_SCHEMA)
        )
    rotation = fit_rotation(points, centroids[0], model.variance_share)
    rotated = stored(_rotate_points(points, rotation))
    for _ in range(model.rounds):
        centroids = _update_centroids(rotated, centroids, rotation)
    return Clustering(centroids, stored(_assign_clusters(rotated, centroids, rotation)))


def _digest(centroid: Column) -> Column:
    return F.sha2(F.array_join(centroid.cast("array<string>"), ","), 256)


def with_inertia(clustering: Clustering) -> DataFrame:
    """Add ``cluster_inertia``, total ``inertia`` and ``centroid_sha256`` to each assignment.

    Inertia is the sum of squared distances, or null if it overflows a long.
    """
    clusters = stored(clustering.clusters())
    total_inertia = clusters.agg(F.sum("cluster_inertia")).scalar()
    # Safe to broadcast: there are at most k clusters.
    enriched = clustering.assignments.join(F.broadcast(clusters), "cluster")
    return enriched.select(
        "vec_id",
        "cluster",
        "distance",
        F.col("cluster_inertia").try_cast("long").alias("cluster_inertia"),
        total_inertia.try_cast("long").alias("inertia"),
        _digest(F.col("centroid")).alias("centroid_sha256"),
    )


# Job entry points that read their input tables from a data directory.


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run k-means (k=16, three iterations) and return assignments with inertia and centroid hash."""
    embeddings = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return with_inertia(cluster_embeddings(embeddings))


def main(data_dir: str, output_dir: str) -> None:
    """Write the assignments as Parquet to ``output_dir``, which must not already exist."""
    spark = (
        SparkSession.builder.appName("clustering").config(map=SETTINGS).getOrCreate()
    )
    embedding_clusters(spark, data_dir).write.parquet(output_dir)


if __name__ == "__main__":
    main(*sys.argv[1:])
