import hashlib
import math
from collections import Counter

import numpy as np
import pytest
from pyspark.errors import PythonException

from parcelworks.llm.clustering import (
    KMeans,
    Rotation,
    cluster_embeddings,
    lower_bounds,
    with_inertia,
)
from tests.llm.corpus import make_embeddings_df, sort_rows, with_colliding_columns


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def reference_lloyd(rows, model):
    """Run Lloyd's algorithm by brute force, using Python integers for exact distances."""
    points = [
        (vec_id, [math.floor(model.scale * float(np.float32(x))) for x in vector])
        for vec_id, vector in rows
        if vector is not None and len(vector) == model.dimensions
        if all(x is not None and math.isfinite(x) for x in vector)
    ]
    hashed_points = (
        (i is None, sha256(f"{model.seed}:{i}"), point) for i, point in points
    )
    centroids = [point for *_, point in sorted(hashed_points)[: model.k]]

    def find_nearest_centroid(point):
        distances = (
            sum((a - b) ** 2 for a, b in zip(point, centroid)) for centroid in centroids
        )
        return min((distance, cluster) for cluster, distance in enumerate(distances))[
            ::-1
        ]

    for _ in range(model.rounds):
        labels = [find_nearest_centroid(point)[0] for _, point in points]
        for cluster in set(labels):
            members = [
                point for (_, point), label in zip(points, labels) if label == cluster
            ]
            centroids[cluster] = [sum(axis) // len(members) for axis in zip(*members)]
    assignments = [(vec_id, *find_nearest_centroid(point)) for vec_id, point in points]
    inertia = Counter()
    for _, cluster, distance in assignments:
        inertia[cluster] += distance
    digests = [sha256(",".join(map(str, centroid))) for centroid in centroids]
    return [
        (i, c, d, inertia[c], inertia.total(), digests[c]) for i, c, d in assignments
    ]


def assert_matches_reference(spark, rows, model):
    clustering = cluster_embeddings(
        with_colliding_columns(make_embeddings_df(spark, rows)).repartition(3), model
    )
    assert sort_rows(with_inertia(clustering).collect()) == sort_rows(
        reference_lloyd(rows, model)
    )
    return clustering


def test_lower_bound_prunes_most_centroids_without_changing_results(spark):
    rng = np.random.default_rng(1)
    low_rank = (
        rng.normal(size=(600, 4)) @ rng.normal(size=(4, 64))
        + rng.normal(size=(600, 64)) / 20
    )
    clustering = assert_matches_reference(spark, list(enumerate(low_rank)), KMeans())
    assert np.mean([row.n_verified for row in clustering.assignments.collect()]) < 2


@pytest.mark.parametrize("share", [0.0, 0.5, 1.0])
def test_handles_ties_empty_clusters_and_duplicate_vectors(spark, share):
    grid = np.random.default_rng(2).integers(-2, 2, size=(400, 3)).astype(float)
    grid[::3] = grid[0]
    model = KMeans(k=12, dimensions=3, scale=1, variance_share=share)
    assert (
        assert_matches_reference(spark, list(enumerate(grid)), model).clusters().count()
        < 12
    )


def test_handles_invalid_vectors_and_null_or_duplicate_ids(spark):
    rows = [
        (1, [0, 0]),
        (1, [0, 0]),
        (1, [-0.01, 5]),
        (None, [3, 3]),
        (-7, [1e6, -1e6]),
    ]
    rows += [
        (2, None),
        (3, []),
        (4, [1]),
        (5, [1, 2, 3]),
        (6, [1, None]),
        (8, [math.nan, 0]),
    ]
    rows += [(9, [math.inf, 0]), (10, [0, -math.inf])]
    assert (
        len(assert_matches_reference(spark, rows, KMeans(dimensions=2)).centroids) == 5
    )
    assert_matches_reference(spark, rows, KMeans(k=2, dimensions=2))


def test_preserves_precision_far_from_origin(spark):
    points = np.random.default_rng(3).normal(size=(100, 4))
    points[:, 0] = 1e15
    assert_matches_reference(spark, list(enumerate(points)), KMeans(k=5, dimensions=4))


def test_raises_when_distances_overflow_long(spark):
    with pytest.raises(PythonException, match="smaller scale"):
        cluster_embeddings(
            make_embeddings_df(spark, [(1, [1e30]), (2, [0])]), KMeans(dimensions=1)
        )


def test_handles_single_vector_and_empty_input(spark):
    assert_matches_reference(spark, [(1, [0.5, 0.5])], KMeans(dimensions=2))
    assert (
        with_inertia(cluster_embeddings(make_embeddings_df(spark, []))).collect() == []
    )


@pytest.mark.parametrize("n_axes", [1, 7, 16])
def test_lower_bound_never_exceeds_exact_distance(n_axes):
    rng = np.random.default_rng(n_axes)
    points = rng.integers(-3, 3, size=(300, 16)) * 10 ** rng.integers(8, size=(300, 1))
    axes = np.linalg.qr(rng.normal(size=(16, 16)))[0][:, :n_axes]
    sketches = np.column_stack(
        Rotation(points[0], rng.normal(size=16), axes).apply(points)
    )
    assert (
        lower_bounds(sketches, sketches)
        <= ((points[:, None] - points) ** 2).sum(axis=2)
    ).all()
