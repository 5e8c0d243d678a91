import datetime as dt
import random
from collections import Counter
from math import inf, nan

import pytest
from pyspark.sql import functions as F

from parcelworks.operators import differences
from parcelworks.operators.differences import table_diff
from tests.helpers import rows, run_command, table

SCHEMA = "id bigint, `a.b` string, note string, x double"


def multiset_difference(old, new):
    """Compute the expected diff with ``Counter`` multisets, treating NaN as null."""
    old, new = (
        Counter(tuple(None if v != v else v for v in row) for row in r)
        for r in (old, new)
    )
    return {
        (*row, old[row], new[row], "added" if new[row] > old[row] else "removed")
        for row in old | new
        if old[row] != new[row]
    }


@pytest.mark.parametrize(
    "range_by", [None, [], ["x", "a.b"]], ids=["first", "none", "two"]
)
def test_diff_matches_multiset_difference(spark, range_by):
    rng = random.Random(3)

    def make_row():
        texts = [None, "", "a", "A", "a ", "é", "é"]
        numbers = [None, nan, 0.0, -0.0, inf, 0.1 + 0.2, 0.3]
        row_id = rng.choice([None, 7, rng.randrange(500)])
        return row_id, *rng.choices(texts, k=2), rng.choice(numbers)

    old = [make_row() for _ in range(1500)]
    new = rng.sample(old, 1480) + rng.sample(old, 10) + [make_row() for _ in range(10)]
    actual = rows(
        table_diff(table(spark, SCHEMA, old), table(spark, SCHEMA, new), range_by)
    )
    assert (
        set(actual) == multiset_difference(old, new)
        and len(actual) == len(set(actual)) > 30
    )


def test_detects_changes_that_a_naive_checksum_would_miss(spark):
    old = [(1, "a", None, 1.0), *[(2, "twice", None, 1.0)] * 2, (3, "a", "b", 1.0)]
    new = [(1, None, "a", 1.0), *[(2, "other", None, 1.0)] * 2, (3, "ab", "", 1.0)]
    for before, after in [(old[:1], new[:1]), (old[1:3], new[1:3]), (old[3:], new[3:])]:
        diff_df = table_diff(table(spark, SCHEMA, before), table(spark, SCHEMA, after))
        assert set(rows(diff_df)) == multiset_difference(before, after)


def test_detects_null_position_and_microsecond_changes_in_nested_values(spark):
    noon = dt.datetime(2025, 1, 1, 12)
    ddl = "id int, times array<timestamp_ntz>"
    old = table(spark, ddl, [(1, [noon, None])])
    for times in ([None, noon], [noon + dt.timedelta(microseconds=1), None]):
        diff_df = table_diff(old, table(spark, ddl, [(1, times)]))
        assert sorted(rows(diff_df, "change")) == ["added", "removed"]


def test_handles_equal_and_empty_tables_and_rejects_schema_mismatch(spark):
    old = table(spark, SCHEMA, [(1, "a", None, nan), (None, None, None, 0.0)])
    equivalent_df = table(
        spark, SCHEMA, [(None, None, None, -0.0), (1, "a", None, None)]
    )
    assert table_diff(old, equivalent_df.select("x", "note", "`a.b`", "ID")).isEmpty()
    assert rows(table_diff(old.limit(0), old), "change") == ["added"] * 2
    assert table_diff(old.limit(0), old.limit(0)).isEmpty()
    with pytest.raises(ValueError, match="columns id, note"):
        table_diff(old, old.drop("note").withColumn("id", F.lit("text")))


def test_only_differing_ranges_are_compared_row_by_row(spark):
    old = spark.range(100_000).withColumn("x", F.col("id") % 7)
    new = old.withColumn("x", F.when(F.col("id") < 99_900, F.col("x")))
    compared_df = differences._filter_to_differing_ranges(
        differences._union_with_sign(old, new), ["id"]
    )
    assert compared_df.count() < 20_000 and table_diff(old, new).count() == 200


def test_diff_command_compares_two_exports(spark, tmp_path):
    old_path, new_path, output_path = (
        str(tmp_path / name) for name in ("old", "new", "out")
    )
    table(spark, "row_id int, x int", [(1, 5), (2, 5), (3, 6)]).write.parquet(old_path)
    table(spark, "row_id int, x int", [(7, 6), (8, 5)]).write.parquet(new_path)
    run_command(spark, "diff", old_path, new_path, output_path, "--ignore", "row_id")
    assert rows(spark.read.parquet(output_path)) == [(5, 2, 1, "removed")]
