import random
from collections import defaultdict
from math import inf

import numpy as np
import pytest
from pyspark.sql import functions as F

from parcelworks.operators.ordering import (
    exact_median,
    exact_quantiles,
    with_group_positions,
    number_rows,
    rank_distinct_values,
    with_slices,
)
from tests.comparison import assert_same_rows
from tests.helpers import physical_plan, rows, table


@pytest.fixture(scope="module")
def skewed():
    """Return (id, key, value) rows with many ties; about a third each have a hot or null key."""
    rng = random.Random(1)
    return [
        (
            i,
            rng.choice(["hot", None, f"k{i % 300}"]),
            rng.choice([5.0, rng.gauss(0, 9)]),
        )
        for i in rng.sample(range(-(10**12), 10**12), 3000)
    ]


@pytest.fixture(scope="module")
def frame(spark, skewed):
    return table(spark, "id bigint, key string, value double", skewed)


def get_sorted_groups(skewed):
    groups = defaultdict(list)
    for i, key, value in sorted(skewed, key=lambda row: (row[2], row[0])):
        groups[key].append((value, i))
    return groups


def test_number_rows_returns_sorted_rows_with_consecutive_numbers(frame, skewed):
    expected = [i for _, i in sorted((value, i) for i, _, value in skewed)]
    numbered_df = number_rows(frame.repartition(7), ["value", "id"])
    assert rows(numbered_df, "row_label", "id") == list(enumerate(expected, 1))


def test_number_rows_matches_spark_ordering_for_nulls_strings_and_infinities(spark):
    expected = [
        (None, 1.0),
        ("", -inf),
        ('a"\\', None),
        ('a"\\', 0.5),
        ("é", inf),
        ("😀", 0.0),
    ]
    numbered_df = number_rows(
        table(spark, "a string, b double", expected[::-1]), ["a", "b"]
    )
    assert rows(numbered_df, "a", "b", by=["row_label"]) == expected


def test_numbering_and_sorting_share_one_shuffle(frame):
    plan = physical_plan(number_rows(frame, ["id"]))
    assert (
        plan.count("Exchange") == plan.count("Sort ") == 1
        and "SinglePartition" not in plan
    )


def test_slices_stay_small_when_half_the_rows_tie(frame):
    sizes = rows(
        with_slices(frame, ["value", "id"], "slice").groupBy("slice").count(), "count"
    )
    assert max(sizes) < 0.15 * sum(sizes)


def test_group_positions_and_lag_lead_values_span_slice_boundaries(frame, skewed):
    expected = []
    for members in get_sorted_groups(skewed).values():
        ids = [None, *(i for _, i in members), None]
        for pos in range(1, len(members) + 1):
            expected.append((ids[pos], pos, len(members), ids[pos - 1], ids[pos + 1]))
    positions_df = with_group_positions(
        frame, ["key"], ["value", "id"], neighbours=["id"]
    )
    actual = rows(
        positions_df, "id", "position", "group_size", "previous.id", "following.id"
    )
    assert sorted(actual) == sorted(expected)


def test_small_groups_use_a_plain_window(frame):
    plan = physical_plan(with_group_positions(frame, ["id"], ["value"]))
    assert plan.count("Exchange") == 1 and "Join" not in plan


def test_tied_values_share_a_rank(frame, skewed):
    values = sorted(value for _, _, value in skewed)
    expected = {(value, values.index(value), len(values)) for value in values}
    assert set(rows(rank_distinct_values(frame, [], "value"))) == expected


def test_quantiles_match_numpy(frame, skewed):
    probabilities = {"low": 0.0, "p10": 0.1, "p50": 0.5, "p99": 0.99, "high": 1.0}
    expected = []
    for key, members in get_sorted_groups(skewed).items():
        values = [value for value, _ in members]
        quantiles = np.quantile(values, list(probabilities.values())).tolist()
        expected.append((key, len(values), sum(values), *quantiles))
    sums = {"total": F.col("value")}
    quantiles_df = exact_quantiles(
        frame, ["key"], "value", probabilities, count_as="n", sums=sums
    )
    assert_same_rows(quantiles_df.collect(), expected)


def test_median_ignores_nulls_and_handles_infinities(spark):
    values = {"a": [1.0, inf, inf], "b": [1.0, inf], "c": [1.0, 2.0, None], "d": [None]}
    df = table(
        spark, "key string, v double", [(k, v) for k, vs in values.items() for v in vs]
    )
    assert dict(rows(exact_median(df, ["key"], "v", "median"))) == {
        "a": inf,
        "b": inf,
        "c": 1.5,
    }
