"""Fixed-effects least squares regression, with one intercept for each of any number of groups.

The intercepts are never estimated. They drop out of the within-group (demeaned) cross products,
which equal the cross products of all rows minus those of the group means. Both are summed on the
executors, so only one small matrix is collected regardless of the number of rows or groups.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Variation below this fraction of a feature's magnitude is treated as floating-point noise.
_NUMERICAL_TOLERANCE = 1e-12


@dataclass(frozen=True)
class GroupedFit:
    """Fitted coefficients, within-group feature cross products and total sample weight."""

    coefficients: np.ndarray
    cross_products: np.ndarray
    weight: float


def _cross_products(vectors_df: DataFrame, size: int) -> np.ndarray:
    """Sum ``weight * v v'`` over sparse vectors, separately for ``is_mean`` false and true."""

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((2, size, size))
        for batch in batches:
            dense = np.zeros((batch.num_rows, size))
            row_indices = np.arange(batch.num_rows).repeat(
                batch["terms"].value_lengths().to_numpy()
            )
            dense[row_indices, batch["terms"].flatten().to_numpy()] = (
                batch["values"].flatten().to_numpy()
            )
            is_mean = batch["is_mean"].to_numpy(zero_copy_only=False)
            for i, mask in enumerate((~is_mean, is_mean)):
                sums[i] += (dense[mask].T * batch["weight"].to_numpy()[mask]) @ dense[
                    mask
                ]
        flat_indices = np.flatnonzero(sums)
        yield pa.record_batch(
            {"cell": flat_indices, "total": sums.ravel()[flat_indices]}
        )

    arrays_df = vectors_df.select(
        "is_mean",
        "weight",
        F.map_keys("v").alias("terms"),
        F.map_values("v").alias("values"),
    )
    partial_sums_df = arrays_df.mapInArrow(
        compute_partial_sums, "cell bigint, total double"
    )
    totals = np.zeros(2 * size * size)
    for flat_index, total in partial_sums_df.groupBy("cell").sum("total").collect():
        totals[flat_index] = total
    return totals.reshape(2, size, size)


def fit_within_groups(
    df: DataFrame,
    group_col: str,
    features: Column,
    num_features: int,
    target: Column,
    weight: Column | None = None,
) -> GroupedFit:
    """Regress ``target`` on ``features``, a sparse map of index to finite value (missing is 0).

    If features are collinear, returns one of the equivalent solutions. ``df`` is scanned twice.
    """
    target_index = num_features
    constant_index = num_features + 1
    extra_entries = F.create_map(
        F.lit(target_index), target, F.lit(constant_index), F.lit(1.0)
    )
    vectors_df = df.select(
        F.col(group_col).alias("group"),
        (F.lit(1) if weight is None else weight).cast("double").alias("weight"),
        F.map_concat(features, extra_entries).alias("v"),
        F.lit(False).alias("is_mean"),
    )
    group_weight = F.col("sums")[constant_index]
    means_df = (
        vectors_df.select("group", "weight", F.explode("v"))
        .groupBy("group", "key")
        .agg(F.sum(F.col("weight") * F.col("value")).alias("value"))
        .groupBy("group")
        .agg(F.map_from_entries(F.collect_list(F.struct("key", "value"))).alias("sums"))
        .select(
            "group",
            group_weight,
            F.transform_values("sums", lambda _, total: total / group_weight),
            F.lit(True),
        )
    )
    total_gram, means_gram = _cross_products(
        vectors_df.union(means_df), num_features + 2
    )
    within_gram = (total_gram - means_gram)[:num_features]
    scale = np.sqrt(total_gram.diagonal()[:num_features])
    scale[scale == 0] = 1
    eigvals, eigvecs = np.linalg.eigh(
        within_gram[:, :num_features] / np.outer(scale, scale)
    )
    eigvals, eigvecs = (
        eigvals[eigvals > _NUMERICAL_TOLERANCE],
        eigvecs[:, eigvals > _NUMERICAL_TOLERANCE],
    )
    coefficients = (
        eigvecs @ (eigvecs.T @ (within_gram[:, target_index] / scale) / eigvals) / scale
    )
    return GroupedFit(
        coefficients,
        within_gram[:, :num_features],
        total_gram[constant_index, constant_index],
    )


def connected_to_first_term(adjacency: np.ndarray) -> np.ndarray:
    """Return a mask of the features reachable from feature 0 in a symmetric adjacency matrix."""
    visited = np.arange(len(adjacency)) == 0
    frontier = visited
    while frontier.any():
        frontier = (adjacency[frontier] != 0).any(axis=0) & ~visited
        visited = visited | frontier
    return visited
