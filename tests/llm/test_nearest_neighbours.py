from collections import defaultdict
from math import inf, nan

import numpy as np
import pyarrow as pa
import pytest

from parcelworks.llm.nearest_neighbours import (
    IndexConfig,
    SearchConfig,
    beam_search,
    build_index,
    measure_recall,
    nearest_embeddings,
    robust_prune,
    search_index,
)
from parcelworks.workspace import stored
from tests.llm.corpus import make_embeddings_df, physical_plan, with_colliding_columns


def make_vectors(kind, count=3000, dimensions=32):
    rng = np.random.default_rng(1)
    points = rng.normal(size=(count, dimensions))
    if kind == "unit":
        points /= np.linalg.norm(points, axis=1, keepdims=True)
    elif kind == "any length":
        points *= np.exp(rng.normal(size=(count, 1)))
    elif kind == "clusters":
        points = (
            points / 4 + rng.normal(size=(40, dimensions))[rng.integers(40, size=count)]
        )
    elif kind == "one crowd":
        points[::3] = points[0] + points[::3] / 100
    return points.astype(np.float32)


def exact_neighbours(rows, query_ids, k):
    ids = np.array([i for i, _ in rows])
    vectors = np.array([v for _, v in rows], float)
    neighbours = {}
    for query_id in query_ids:
        scores = (vectors * vectors[ids == query_id]).cumsum(axis=1)[:, -1]
        ranked = (i for i in np.lexsort([ids, -scores]) if ids[i] != query_id)
        neighbours[query_id] = [(ids[i], scores[i]) for i, _ in zip(ranked, range(k))]
    return neighbours


def group_by_query(result_df):
    neighbours = defaultdict(list)
    for row in sorted(result_df.collect()):
        neighbours[row.query_id].append((row.vec_id, row.score))
        assert row.rank == len(neighbours[row.query_id])
    return dict(neighbours)


def recall(actual, expected):
    n_matches = sum(
        len(set(actual[query_id]) & set(top_k)) for query_id, top_k in expected.items()
    )
    return n_matches / sum(map(len, expected.values()))


def index_and_search(df, queries, index_config=IndexConfig(), search=SearchConfig()):
    return group_by_query(
        search_index(stored(build_index(df, index_config)), queries, search)
    )


@pytest.mark.parametrize("kind", ["unit", "any length", "clusters", "one crowd"])
def test_recall_across_multiple_shards_and_blocks(spark, kind):
    rows = list(enumerate(make_vectors(kind)))
    df = make_embeddings_df(spark, rows)
    index_config = IndexConfig(shard_rows=1600)
    search_config = SearchConfig(block_rows=60)
    actual = index_and_search(
        df, df.filter("vec_id % 20 = 0"), index_config, search_config
    )
    assert recall(actual, exact_neighbours(rows, range(0, 3000, 20), 20)) >= 0.95
    for top_k in actual.values():
        assert len(top_k) == 20 and top_k == sorted(
            top_k, key=lambda hit: (-hit[1], hit[0])
        )


def test_recall_on_sample_embeddings(spark, typical_market):
    rows = spark.read.parquet(f"{typical_market}/embeddings.parquet")[
        ["vec_id", "embedding"]
    ]
    rows, result_df = rows.collect(), nearest_embeddings(spark, typical_market)
    expected = exact_neighbours(rows, [i for i, _ in rows if i % 20 == 0], 20)
    assert result_df.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "double"),
    ]
    assert recall(group_by_query(result_df), expected) >= 0.99
    assert "WindowGroupLimit" in physical_plan(
        result_df
    ) and "NestedLoop" not in physical_plan(result_df)


def test_measured_recall_matches_reference_for_low_recall_index(spark):
    rows = list(enumerate(make_vectors("unit")))
    df = make_embeddings_df(spark, rows)
    search_config = SearchConfig(k=5, beam=1)
    index = stored(build_index(df, IndexConfig(degree=6)))
    queries = df.filter("vec_id % 20 = 0")
    neighbours = group_by_query(search_index(index, queries, search_config))
    expected = recall(neighbours, exact_neighbours(rows, range(0, 3000, 20), 5))
    assert (
        measure_recall(index, queries, search_config) == pytest.approx(expected)
        and expected < 0.9
    )


def test_robust_prune_matches_published_algorithm():
    points = make_vectors("any length", 60, 3)
    node_ids = np.arange(60)
    for alpha in (1.0, 1.2, 2.0):
        pruned_edges = robust_prune(
            points, node_ids, np.tile(node_ids, (60, 1)), 8, alpha
        )
        distances = np.linalg.norm(points[:, None].astype(float) - points, axis=2)
        for node, edges in enumerate(pruned_edges):
            expected = []
            for candidate in distances[node].argsort()[1:]:
                if all(
                    alpha * distances[neighbour, candidate] > distances[node, candidate]
                    for neighbour in expected
                ):
                    expected.append(candidate)
            assert list(edges[edges != node]) == expected[:8]


def test_beam_search_visits_small_fraction_of_graph():
    points = make_vectors("unit", 5000, 8)
    edges, is_entry = IndexConfig().link(points)
    beams, visited = beam_search(
        points, edges, np.flatnonzero(is_entry), points[-100:], 16
    )
    assert list(beams[:, 0]) == list(range(4900, 5000))
    assert is_entry.sum() < 50 and (visited >= 0).sum(axis=1).max() < 50


def test_every_vector_is_indexed_once_and_reachable(spark):
    df = make_embeddings_df(spark, list(enumerate(make_vectors("one crowd", 900))))
    nodes = build_index(df, IndexConfig(degree=4, beam=8, shard_rows=300)).collect()
    assert sorted(i for node in nodes for i in node.vec_ids) == list(range(900))
    edges = {(node.shard, node.node): node.edges for node in nodes}
    reachable = [(node.shard, node.node) for node in nodes if node.is_entry]
    for shard, node in reachable:
        reachable += {
            (shard, neighbour) for neighbour in edges[shard, node]
        }.difference(reachable)
    assert set(reachable) == set(edges) and {shard for shard, _ in edges} == {0, 1, 2}


def test_handles_many_duplicate_vectors_and_breaks_ties_by_smallest_id(spark):
    points = make_vectors("unit", 1200)
    points[::3] = points[0]
    rows = list(enumerate(points))
    df = make_embeddings_df(spark, rows)
    actual = index_and_search(
        df, df.filter("vec_id IN (0, 30, 900)"), IndexConfig(shard_rows=400)
    )
    assert actual == exact_neighbours(rows, [0, 30, 900], 20)


@pytest.mark.parametrize("kind", [pa.float32(), pa.float64()], ids=str)
def test_handles_edge_case_vectors_and_null_or_duplicate_ids(spark, kind):
    rows = [
        (0, [1, 0]),
        (-20, [1, 1]),
        (1, [2, 0]),
        (1, [2, 0]),
        (1, [9, 9]),
        (2, [-1, 3]),
    ]
    rows += [
        (3, None),
        (4, []),
        (5, [0, -0.0]),
        (6, [1, None]),
        (7, [nan, 1]),
        (8, [1, -inf]),
    ]
    rows += [(None, [5, 5]), (9, [2.0**100, 0]), (10, [2.0**-100, 0]), (11, [inf, 1])]
    rows += [(40, [1, 2, 3]), (41, [1, 0, 0]), (60, [7]), (80, [0, 0])]
    df = with_colliding_columns(make_embeddings_df(spark, rows, kind))
    assert index_and_search(df, df.filter("vec_id % 20 = 0")) == {
        0: [(9, 2.0**100), (1, 2), (-20, 1), (10, 2.0**-100), (2, -1)],
        -20: [(9, 2.0**100), (1, 2), (2, 2), (0, 1), (10, 2.0**-100)],
        40: [(41, 1)],
    }


def test_external_queries_can_match_same_id(spark):
    df = make_embeddings_df(spark, [(1, [1, 0]), (2, [0, 1])])
    queries = make_embeddings_df(spark, [(1, [3, 1])], pa.float64())
    assert index_and_search(
        df, queries, search=SearchConfig(k=1, skip_own_id=False)
    ) == {1: [(1, 3)]}


def test_empty_index_or_queries_return_no_rows(spark):
    df = make_embeddings_df(spark, [(1, [1, 0]), (2, [0, 1])])
    empty_df = make_embeddings_df(spark, [])
    assert index_and_search(empty_df, df) == index_and_search(df, empty_df) == {}
