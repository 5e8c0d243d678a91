"""Tests for the query plan properties that let reports scale to large, skewed inputs."""

import re

import pytest
from pyspark.sql import functions as F

from parcelworks.operators.ordering import with_group_positions
from parcelworks.rentals.cleaning import prepare_market_listings
from parcelworks.sales import cleaning, prices
from parcelworks.sources.batch_tables import KeyedTable
from parcelworks.streaming.sales import with_benchmarks
from parcelworks.workspace import stored
from tests.helpers import physical_plan, rows, settings

SKEW_JOIN_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.shuffle.partitions": "32",
}


@pytest.fixture
def hot(spark):
    """Return a skewed DataFrame in which a third of the rows share one hot key."""
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 5000)
    return spark.range(60_000, numPartitions=8).withColumn("key", key)


def test_price_report_uses_one_pruned_scan_with_pushdown_and_one_shuffle(
    spark, typical_market
):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = physical_plan(
            cleaning.run_avg_price_by_year_subtype(spark, typical_market)
        )
    assert plan.count("FileScan") == plan.count("Exchange") == 1
    assert re.search(r"PushedFilters: \[.*In\(property_sub_type_en", plan)
    assert "remarks" not in plan and "actual_area" not in plan


def test_listing_cleaning_uses_one_shuffle_with_partial_aggregation(
    spark, typical_market
):
    listings_df = spark.read.parquet(f"{typical_market}/rental_listings.parquet")
    plan = physical_plan(prepare_market_listings(listings_df))
    assert (
        plan.count("Exchange") == 1 and "partial_min_by" in plan and "Sort" not in plan
    )
    assert "EqualTo(city,Dubai)" in plan and "posted_date" not in plan


def test_top_sales_applies_window_group_limit_before_shuffle(spark, typical_market):
    plan = physical_plan(prices.run_top_sales_by_area_year(spark, typical_market))
    assert re.search("WindowGroupLimit.*Partial", plan)


def test_with_group_positions_spreads_hot_key_across_partitions(spark, hot):
    with settings(
        spark,
        {**SKEW_JOIN_CONF, "spark.sql.adaptive.coalescePartitions.enabled": "false"},
    ):
        ranked_df = with_group_positions(hot, ["key"], ["id"])
        partition_sizes_df = ranked_df.groupBy(F.spark_partition_id()).agg(
            F.count("position").alias("rows")
        )
        assert max(rows(partition_sizes_df, "rows")) < 60_000 / 8


def test_stored_summary_uses_broadcast_join_when_small_and_skew_join_otherwise(
    spark, hot
):
    summary_df = hot.groupBy("key").count()
    assert "BroadcastHashJoin" in physical_plan(hot.join(stored(summary_df), "key"))
    with settings(spark, SKEW_JOIN_CONF):
        joined_df = hot.join(stored(summary_df), "key")
        assert joined_df.toArrow().num_rows == 60_000
        assert "skew=true" in physical_plan(joined_df)


def test_read_after_small_upsert_does_not_shuffle_snapshot(spark, hot, tmp_path):
    keyed_table = KeyedTable(
        spark, str(tmp_path), "id bigint, key bigint", key=["id"], version=["key"]
    )
    keyed_table.upsert(0, hot)
    keyed_table.upsert(1, hot.filter(F.col("id") < 10))
    plan = physical_plan(keyed_table.read())
    assert (
        plan.count("BroadcastHashJoin") == 2
        and plan.count("Exchange hashpartitioning") == 1
    )


def test_benchmark_join_spreads_hot_key_without_broadcast_or_aqe(spark, hot):
    changes_df = hot.select(
        F.col("id").alias("change_id"),
        F.col("key").alias("year"),
        F.lit("Bay").alias("area_name_en"),
        F.lit("Flat").alias("property_sub_type_en"),
    )
    with settings(spark, {**SKEW_JOIN_CONF, "spark.sql.adaptive.enabled": "false"}):
        joined_df = with_benchmarks(changes_df, changes_df.drop("change_id").distinct())
        partition_sizes = rows(
            joined_df.groupBy(F.spark_partition_id()).count(), "count"
        )
    assert sum(partition_sizes) == 60_000 and max(partition_sizes) < 60_000 / 12


def test_salted_join_does_not_broadcast_stored_benchmarks(spark, hot):
    changes_df = hot.select(
        F.col("id").alias("change_id"),
        F.col("key").alias("year"),
        F.concat(F.lit("Area "), "key").alias("area_name_en"),
        F.lit("Flat").alias("property_sub_type_en"),
    )
    joined_df = with_benchmarks(
        changes_df, stored(changes_df.drop("change_id").distinct())
    )
    assert joined_df.toArrow().num_rows == 60_000
    assert "Broadcast" not in physical_plan(joined_df)
