import datetime as dt
import random
from math import nan

import numpy as np
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from parcelworks.market.places import LONG_NAME_THRESHOLD, edit_distance_join
from parcelworks.models.rent_models import k_means
from parcelworks.operators import frames
from parcelworks.operators.components import connected_components
from parcelworks.operators.frames import (
    pivot_series,
    forward_fill,
    deduplicate_rows,
    first_per_key,
    last_per_key,
    split_into_batches,
)
from parcelworks.operators.regression import fit_within_groups
from parcelworks.rentals.maps import nearest_neighbours
from parcelworks.rentals.rents import sigma_clip
from tests import brute_force
from tests.comparison import assert_same_rows
from tests.helpers import rows, settings, table


@pytest.mark.parametrize("order_by", [["id"], ["zero", "id"]])
def test_first_and_last_per_key_preserve_nulls(spark, order_by):
    data = [("a", 0, 1, None), ("a", 0, 2, "x"), ("a", 0, 3, None), (None, 0, 4, "y")]
    df = table(spark, "key string, zero int, id int, note string", data)
    assert rows(last_per_key(df, ["key"], order_by), by=["id"]) == data[2:]
    first_df = first_per_key(df, ["key"], order_by, count_as="n")
    assert rows(first_df, "id", "note", "n", by=["id"]) == [(1, None, 3), (4, "y", 1)]


def test_special_characters_in_column_names_are_preserved(spark):
    df = table(
        spark,
        "id int, `Size sq.ft` double, `a``b` string",
        [(2, nan, "x"), (1, None, "x")],
    )
    result_df = frames.move_column(
        deduplicate_rows(frames.null_nans(df), ["id"]), "ID", 1
    )
    assert result_df.columns == ["Size sq.ft", "ID", "a`b"]
    assert rows(result_df) == [(None, 1, "x")]


def test_rename_columns_raises_on_missing_column(spark):
    with pytest.raises(ValueError, match="EXUSEU"):
        frames.rename_columns(spark.range(1), {"ID": "key", "EXUSEU": "usd_eur"})


def test_profile_treats_nan_as_missing_and_signed_zeros_as_equal(spark):
    df = table(spark, "x double, s string", [(0.0, ""), (-0.0, "é😀"), (nan, None)])
    assert set(rows(frames.profile_columns(df))) == {
        ("x", 3, 1, 1, 2, None),
        ("s", 3, 1, 2, 1, 2),
    }
    assert dict(rows(frames.null_counts(df.limit(0)))) == {"x": 0, "s": 0}


def test_series_are_pivoted_and_forward_filled(spark):
    jan, feb, mar, apr = (dt.date(2020, month, 1) for month in range(1, 5))
    data = [("a", jan, 1.0), ("a", mar, 3.0), ("b", mar, 9.0)]
    df = table(spark, "s string, d date, v double", data)
    pivoted_df = pivot_series(df, "d", "s", "v", {"a": "first", "b": "second"})
    assert rows(pivoted_df, by=["d"]) == [(jan, 1.0, None), (mar, 3.0, 9.0)]
    filled_df = forward_fill(df, ["s"], "d", "month", "month", until=F.lit(apr))
    expected = [(jan, 1.0), (feb, 1.0), (mar, 3.0), (apr, 3.0), (mar, 9.0), (apr, 9.0)]
    assert rows(filled_df, "month", "v", by=["s", "month"]) == expected


def test_batches_contain_every_row_once_and_in_order(spark):
    ids = [-(2**63), -5, 0, 0, 7, 2**63 - 1]
    batches = split_into_batches(
        table(spark, "id bigint", [(i,) for i in ids]), "id", 3
    )
    assert [rows(batch, "id") for batch in batches] == [ids[:1], ids[1:5], ids[5:]]


@pytest.mark.parametrize("task_links", [5, 10**6], ids=["contracted", "one pass"])
def test_connected_components_of_chain_star_and_random_edges_across_partitions(
    spark, monkeypatch, task_links
):
    monkeypatch.setattr("parcelworks.operators.components.TASK_LINKS", task_links)
    rng = random.Random(2)
    edges = [(i, i + 1) for i in range(1500)] + [(5000, 5000 + i) for i in range(1000)]
    edges += [(rng.randrange(-900, 0), rng.randrange(-900, 0)) for _ in range(450)]
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        labelled_df = connected_components(
            table(spark, "a bigint, b bigint", edges + edges[:50])
        )
    components_df = labelled_df.groupBy("component").agg(
        F.collect_set("node").alias("nodes")
    )
    assert set(map(frozenset, rows(components_df, "nodes"))) == brute_force.components(
        edges
    )


def test_edit_distance_join_matches_brute_force_across_string_lengths(spark):
    rng = random.Random(3)

    def add_typos(name):
        for _ in range(rng.randrange(4)):
            pos = rng.randrange(len(name) + 1)
            name = (
                name[:pos]
                + rng.choice(["", "a", "😀"])
                + name[pos + rng.randrange(2) :]
            )
        return name

    lengths = [
        1,
        2,
        3,
        9,
        *range(LONG_NAME_THRESHOLD - 3, LONG_NAME_THRESHOLD + 4),
        100,
    ]
    names = ["".join(rng.choices("ab é😀", k=length)) for length in lengths]
    left, right = ({add_typos(name) for name in names * 6} for _ in range(2))
    pairs = ((a, b) for a in left for b in right if abs(len(a) - len(b)) <= 2)
    distances = ((a, b, brute_force.edit_distance(a, b)) for a, b in pairs)
    input_dfs = (
        table(spark, "text string", [(name,) for name in side])
        for side in (left, right)
    )
    assert sorted(rows(edit_distance_join(*input_dfs, 2))) == sorted(
        d for d in distances if d[2] <= 2
    )


def test_nearest_neighbours_match_brute_force_across_densities_antimeridian_and_pole(
    spark,
):
    rng = random.Random(4)
    positions = [(25.0, 55.0)] * 60 + [(-40.0, 10.0)]
    for stddev in (1e-6, 1e-5, 1e-4, 1e-3, 1e-2, 6e-2):
        positions += [(rng.gauss(25, stddev), rng.gauss(55, stddev)) for _ in range(70)]
    positions += [
        (rng.gauss(0, 0.01), rng.gauss(0, 0.01) % 360 - 180) for _ in range(40)
    ]
    positions += [(rng.uniform(89.97, 90), rng.uniform(-180, 180)) for _ in range(40)]
    rng.shuffle(positions)
    points = dict(enumerate(positions))
    data = [("flat", i, *coords) for i, coords in points.items()] + [
        ("villa", -1, 25.0, 55.0)
    ]
    df = table(spark, "kind string, n bigint, latitude double, longitude double", data)
    neighbours_df = nearest_neighbours(
        df, ["kind"], "n", "latitude", k=5, radius_m=2000
    )
    assert sorted(
        rows(neighbours_df.drop("neighbour_value"))
    ) == brute_force.find_nearest_neighbours(points, 5, 2000)


@pytest.mark.parametrize("tail", [4096, 12])
def test_sigma_clip_matches_brute_force_regardless_of_tail_size(spark, tail):
    rng = random.Random(5)
    groups = {
        "heavy": [round(rng.lognormvariate(0, 0.6), 1) for _ in range(600)],
        "ladder": [1.0] * 30 + [10.0**power for power in range(2, 12)],
        "equal": [0.1] * 50,
        None: [7.0],
    }
    data = [(key, value) for key, values in groups.items() for value in values]
    df = table(
        spark, "id int, key string, v double", [(i, *row) for i, row in enumerate(data)]
    )
    expected = [
        (key, *brute_force.sigma_clip(values)) for key, values in groups.items()
    ]
    assert_same_rows(sigma_clip(df, ["key"], "v", "id", tail=tail).collect(), expected)


def test_within_group_fit_residuals_match_dummy_variable_regression(spark):
    rng = np.random.default_rng(6)
    group_ids = rng.integers(0, 30, 400)
    base_features = rng.normal(100, 1, (400, 2))
    features = np.column_stack(
        [base_features, base_features.sum(axis=1), group_ids * 0.1, np.zeros(400)]
    )
    target = base_features @ [2, -1] + np.sin(group_ids) + rng.normal(0, 0.1, 400)
    data = zip(group_ids.tolist(), features.tolist(), target.tolist())
    df = table(spark, "g int, x array<double>, y double", data)
    fit = fit_within_groups(
        df, "g", F.map_from_arrays(F.lit([*range(5)]), "x"), 5, F.col("y")
    )

    def compute_residuals(design_matrix, values):
        return values - design_matrix @ np.linalg.lstsq(design_matrix, values)[0]

    group_dummies = np.eye(30)[group_ids]
    expected = compute_residuals(np.hstack([group_dummies, features]), target)
    actual = compute_residuals(group_dummies, target - features @ fit.coefficients)
    assert actual == pytest.approx(expected, abs=1e-7)
    assert fit.weight == 400


def test_k_means_with_fewer_points_than_k_returns_each_point_regardless_of_weight(
    spark,
):
    points_df = table(spark, "x double, n bigint", [(0.0, 10**9), (1.0, 1), (5.0, 1)])
    assert sorted(k_means(points_df, ["x"], "n", 6).ravel()) == [0, 1, 5]


def test_k_means_isolates_outlier_and_raises_if_not_converged(spark):
    id_col = F.col("id")
    x = F.when(id_col == 777, 1e6).otherwise(id_col % 2 * 100 + id_col / 1e5)
    points_df = spark.range(20_000).select(x.alias("x"), F.lit(1).alias("n"))
    centroids = sorted(k_means(points_df, ["x"], "n", 3).ravel())
    assert centroids == pytest.approx([0.1, 100.1, 1e6], abs=0.001)
    with pytest.raises(RuntimeError, match="not settled"):
        k_means(points_df, ["x"], "n", 3, max_passes=2)


def test_pivot_series_raises_on_multiple_values_per_series_and_date(spark):
    quotes_df = table(
        spark, "day int, code string, rate double", [(1, "A", 1.0), (1, "A", 9.0)]
    )
    with pytest.raises(SparkRuntimeException, match="A has several values on 1"):
        pivot_series(quotes_df, "day", "code", "rate", {"A": "a"}).collect()
