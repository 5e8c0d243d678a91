"""Rental supply and time-on-market reports, computed from raw listings."""

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parcelworks.currencies import AED_PER_USD
from parcelworks.functions import (
    positive_finite_or_null,
    is_valid_coordinate,
    is_positive_finite,
    nan_to_null,
    parse_date,
    tidy,
    normalize_key,
)
from parcelworks.operators.components import (
    connected_components,
    map_nodes_to_components,
)
from parcelworks.operators.ordering import with_group_positions
from parcelworks.workspace import materialize, stored

MAX_AGE_DAYS = 3_650
_SKETCH_MERGE_GROUPS = 512


def prepare_dated_postings(listings: DataFrame) -> DataFrame:
    """Filter to postings with a valid date and age, and add ``start_date`` and ``end_date``."""
    age_days = F.col("age_of_listing_in_days")
    start_date = parse_date("posted_date")
    return listings.filter(
        age_days.between(0, MAX_AGE_DAYS) & start_date.isNotNull()
    ).withColumns(
        {
            "start_date": start_date,
            "end_date": F.date_add(start_date, age_days.try_cast("int")),
        }
    )


def merge_relisting_spells(listings: DataFrame, max_gap_days: int = 14) -> DataFrame:
    """Sessionize each unit's postings into on-market spells, with the first and last rent in AED.

    Postings with the same start date always share a spell, so they are pre-aggregated. This limits
    each window partition to one row per day, however often a unit is posted.
    """
    unit_keys = ["address", "beds", "area_in_sqft"]
    daily_postings = (
        prepare_dated_postings(listings)
        .filter(F.col("beds").isNotNull() & is_positive_finite("area_in_sqft"))
        .withColumns({"address": normalize_key("address"), "rent": nan_to_null("rent")})
        .groupBy(*unit_keys, "start_date")
        .agg(
            F.max("end_date").alias("end_date"),
            F.count("*").alias("postings"),
            F.min("row_id").alias("first_row_id"),
            F.min_by("rent", "row_id").alias("first_rent"),
            F.max_by("rent", "row_id").alias("last_rent"),
        )
        .filter(F.col("address").isNotNull())
    )
    unit_window = Window.partitionBy(*unit_keys).orderBy("start_date")
    prev_max_end = F.max("end_date").over(
        unit_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        daily_postings.withColumn(
            "is_new", F.datediff("start_date", prev_max_end) > max_gap_days
        )
        .withColumn("spell", F.count_if("is_new").over(unit_window))
        .groupBy(*unit_keys, "spell")
        .agg(
            F.min_by("first_row_id", "start_date").alias("first_row_id"),
            F.min("start_date").alias("start_date"),
            F.max("end_date").alias("end_date"),
            F.sum("postings").alias("postings"),
            F.min_by("first_rent", "start_date").alias("first_rent"),
            F.max_by("last_rent", "start_date").alias("last_rent"),
        )
        .drop(*unit_keys, "spell")
    )


def count_daily_active_listings(
    listings: DataFrame, aed_per_usd: float = AED_PER_USD
) -> DataFrame:
    """Count daily active and new postings per city and type, with the average active rent in USD.

    Date ranges are split at month boundaries and identical intervals are pre-aggregated. A month
    has at most 496 distinct intervals, which bounds the number of rows exploded into days. Unlike
    a running total, this never subtracts, so an extreme rent cannot cause precision loss on the
    days after its posting ends.
    """
    month = F.col("month")
    one_month = F.make_ym_interval(months=F.lit(1))
    months = F.sequence(F.trunc("start_date", "month"), "end_date", one_month)
    postings = prepare_dated_postings(listings).select(
        tidy("city").alias("city"),
        tidy("type").alias("type"),
        (positive_finite_or_null("rent") / aed_per_usd).alias("rent"),
        "start_date",
        "end_date",
    )
    intervals = (
        postings.withColumn("month", F.explode(months))
        .groupBy(
            "city",
            "type",
            F.greatest("start_date", month).alias("first_day"),
            F.least("end_date", F.last_day(month)).alias("last_day"),
        )
        .agg(
            F.count("*").alias("online"),
            F.count_if(F.col("start_date") >= month).alias("posted"),
            F.count("rent").alias("priced"),
            F.sum("rent").alias("rents"),
        )
    )
    is_first_day = F.col("active_date") == F.col("first_day")
    return (
        intervals.withColumn(
            "active_date", F.explode(F.sequence("first_day", "last_day"))
        )
        .groupBy("city", "type", "active_date")
        .agg(
            F.sum("online").alias("active_listings"),
            F.sum(F.when(is_first_day, F.col("posted")).otherwise(0)).alias(
                "new_listings"
            ),
            F.try_divide(F.sum("rents"), F.sum("priced")).alias("avg_rent"),
        )
    )


def _build_similar_size_edges(
    nodes: DataFrame, block_key: str, tolerance: float
) -> DataFrame:
    """Link each node to its predecessor by size, if the difference is within ``tolerance``.

    Nodes are blocked on ``block_key`` and bedroom count. These edges produce the same connected
    components as linking all pairs within the tolerance in each block.
    """
    keyed = nodes.filter(F.col(block_key).isNotNull()).select(
        block_key, "beds", "size", "advert"
    )
    ordered = with_group_positions(
        keyed, [block_key, "beds"], ["size", "advert"], neighbours=["size", "advert"]
    )
    matched = ordered.filter(F.col("size") - F.col("previous.size") <= tolerance)
    return matched.select(
        F.col("advert").alias("a"), F.col("previous.advert").alias("b")
    )


def same_unit_clusters(listings: DataFrame, size_tolerance: float = 5.0) -> DataFrame:
    """Cluster postings of the same unit, using the lowest ``row_id`` as the cluster ID.

    Postings match if they have the same bedroom count, sizes within ``size_tolerance`` square feet,
    and the same normalized address or coordinates. Matches are transitive, with no depth limit.
    """
    match_fields = F.struct(
        "beds",
        F.col("area_in_sqft").alias("size"),
        normalize_key("address").alias("address"),
        F.when(is_valid_coordinate(), F.struct("latitude", "longitude")).alias("pin"),
    )
    can_link = (
        F.col("beds").isNotNull() & is_positive_finite("area_in_sqft")
    ).eqNullSafe(True)
    postings = materialize(
        listings.filter(can_link).select("row_id", match_fields.alias("traits"))
    )
    has_block_key = (
        F.col("traits.address").isNotNull() | F.col("traits.pin").isNotNull()
    )
    nodes = materialize(
        postings.filter(has_block_key)
        .groupBy("traits")
        .agg(F.min("row_id").alias("advert"))
    )
    flat_nodes = nodes.select("advert", "traits.*")
    address_edges, geo_edges = (
        _build_similar_size_edges(flat_nodes, k, size_tolerance)
        for k in ("address", "pin")
    )
    units = map_nodes_to_components(
        nodes, "advert", connected_components(address_edges.union(geo_edges))
    )
    members = materialize(
        postings.join(units, "traits", "left")
        .select("row_id", F.coalesce("advert", "row_id").alias("home"))
        .union(listings.filter(~can_link).select("row_id", "row_id"))
    )
    clusters = members.groupBy("home").agg(
        F.min("row_id").alias("cluster_id"), F.count("*").alias("cluster_size")
    )
    return members.join(stored(clusters), "home").drop("home")


def find_frequent_addresses(listings: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Find the addresses with more than ``min_share`` of all postings, with estimated counts.

    Shuffles fixed-size frequent-item sketches instead of addresses. The estimation error is less
    than a quarter of ``min_share``, so there are no false negatives above ``min_share`` and no
    false positives below half of it.
    """
    share_threshold = 0.75 * min_share
    max_items = math.ceil(14 / min_share)
    k = math.ceil(2 / min_share)
    addresses = listings.select(
        F.explode(F.array(normalize_key("address"))).alias("address")
    )
    # Merge sketches in two stages, so that no single task receives one from every partition.
    sketches = (
        addresses.filter(F.col("address").isNotNull())
        .groupBy(F.spark_partition_id() % _SKETCH_MERGE_GROUPS)
        .agg(
            F.call_function(
                "approx_top_k_accumulate", "address", F.lit(max_items)
            ).alias("sketch"),
            F.count("*").alias("rows"),
        )
    )
    merged_sketch = F.call_function("approx_top_k_combine", "sketch", F.lit(max_items))
    top_k = F.call_function("approx_top_k_estimate", merged_sketch, F.lit(k))
    # Group by a constant so that empty input yields no rows; Spark cannot combine zero sketches.
    return (
        sketches.groupBy(F.lit(True))
        .agg(top_k.alias("top"), F.sum("rows").alias("total"))
        .select(F.inline("top").alias("address", "postings"), "total")
        .filter(F.col("postings") >= share_threshold * F.col("total"))
        .drop("total")
    )


# Job entry points that read tables from a data directory.


def run_relisting_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report time on market by merging each unit's repeated postings into spells."""
    listings = spark.read.parquet(f"{data_dir}/rental_listings.parquet")
    return merge_relisting_spells(listings)


def run_daily_active_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily active postings and their average rent per city and type."""
    listings = spark.read.parquet(f"{data_dir}/rental_listings.parquet")
    return count_daily_active_listings(listings)


def run_same_unit_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster postings of the same unit across different address spellings and coordinates."""
    listings = spark.read.parquet(f"{data_dir}/rental_listings.parquet")
    return same_unit_clusters(listings)


def run_frequent_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the most frequently listed addresses, with estimated posting counts."""
    listings = spark.read.parquet(f"{data_dir}/rental_listings.parquet")
    return find_frequent_addresses(listings)
