"""Quarantine bait and mistyped adverts, including all reposts, and publish the remaining listings.

An *advert* is a set of postings that differ only in id, date and age. Text is compared without
normalisation, nulls compare equal, and NaN is treated as null. The latest verdict on any posting
applies to the whole advert, so a later ``genuine`` verdict overrides an earlier ``bait`` verdict.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelworks.functions import quoted
from parcelworks.moderation.reviews import (
    OFFENCES,
    REVIEW_ORDER,
    advert_key,
    get_latest_verdicts,
    unusable_reviews,
)
from parcelworks.operators.differences import table_diff
from parcelworks.sources.outputs import (
    register_table,
    set_aside,
    write_split_by_condition,
)
from parcelworks.sources.publishing import new_version
from parcelworks.workspace import new_scratch_path, stored

REMAINING_TABLE = "remaining_listings"
QUARANTINE_TABLE = "taken_down_listings"
UNUSABLE_REVIEWS = "unusable_reviews"
DECISION_COLUMNS = ("advert_id", *REVIEW_ORDER, "verdict")


class TakedownReconciliationError(RuntimeError):
    """Raised when the remaining and quarantined listings do not reconcile with the input."""


class TakedownResult(NamedTuple):
    """Remaining and taken-down listings, with all raw columns plus ``DECISION_COLUMNS``."""

    remaining: DataFrame
    taken_down: DataFrame


def with_decisions(listings: DataFrame, reviews: DataFrame) -> DataFrame:
    """Add ``advert_id`` (the advert's lowest ``row_id``) and its latest valid review, or null.

    Skewed adverts are aggregated map-side and joined back with a shuffle that can split skewed
    partitions. Adverts with a single posting and no review are left out of the lookup table.
    """
    advert = advert_key(listings)
    # A leading numeric hash speeds up sorting; comparing the full key resolves hash collisions.
    advert_hash = F.hash(advert)
    postings = listings.select("row_id", advert.alias("_advert"))
    review = F.struct(*REVIEW_ORDER, "verdict").alias("_review")
    with_reviews = postings.join(
        get_latest_verdicts(reviews).select("row_id", review), "row_id", "left"
    )
    adverts = with_reviews.groupBy(F.hash("_advert").alias("_digest"), "_advert").agg(
        F.min("row_id").alias("advert_id"),
        F.max("_review").alias("_review"),
        (F.count("*") > 1).alias("_is_reposted"),
    )
    advert_lookup = stored(
        adverts.filter(F.col("_is_reposted") | F.col("_review").isNotNull())
    )
    join_condition = [advert_hash == F.col("_digest"), advert == F.col("_advert")]
    joined = listings.join(advert_lookup, join_condition, "left")
    advert_id = F.coalesce("advert_id", "row_id").alias("advert_id")
    return joined.select(*map(quoted, listings.columns), advert_id, "_review.*")


def reconcile_outputs(listings: DataFrame, outputs: TakedownResult) -> None:
    """Raise ``TakedownReconciliationError`` unless the outputs contain exactly the input rows."""
    combined = outputs.remaining.union(outputs.taken_down).drop(*DECISION_COLUMNS)
    if diff := table_diff(listings, combined, ["row_id"]).first():
        raise TakedownReconciliationError(
            f"listing {diff.row_id} would be {diff.change} by mistake"
        )


def take_down(
    listings: DataFrame, reviews: DataFrame, output_dir: str
) -> TakedownResult:
    """Overwrite the remaining and taken-down listing tables, and quarantine unusable reviews.

    Neither table is published until both are read back and reconciled with the input. Rental
    cleaning can read the remaining listings directly, since reposts share the same values in the
    added columns. Any decision columns from an earlier run are dropped and recomputed.
    """
    spark = listings.sparkSession
    listings = listings.drop(*DECISION_COLUMNS)
    decisions = with_decisions(listings, reviews)
    is_offence = F.col("verdict").isin(*OFFENCES)
    with (
        new_version(spark, output_dir, REMAINING_TABLE) as remaining_path,
        new_version(spark, output_dir, QUARANTINE_TABLE) as quarantine_path,
    ):
        write_split_by_condition(decisions, is_offence, quarantine_path, remaining_path)
        reader = spark.read.schema(decisions.schema)
        reconcile_outputs(
            listings,
            TakedownResult(
                reader.parquet(remaining_path), reader.parquet(quarantine_path)
            ),
        )
        set_aside(unusable_reviews(reviews, listings), output_dir, UNUSABLE_REVIEWS)
    tables = (
        register_table(spark, name, f"{output_dir}/{name}", decisions.schema)
        for name in (REMAINING_TABLE, QUARANTINE_TABLE)
    )
    return TakedownResult(*tables)


# Job entry points that read their input tables from a data directory.


def run_listing_takedown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the takedown and read each listing's advert, review and status from the saved tables."""
    listings = spark.read.parquet(f"{data_dir}/rental_listings.parquet")
    reviews = spark.read.parquet(f"{data_dir}/listing_reviews.parquet")
    remaining, taken_down = take_down(
        listings, reviews, new_scratch_path(spark, "moderation")
    )
    output_cols = "row_id", "advert_id", "review_id", "verdict"
    return remaining.select(*output_cols, F.lit(False).alias("taken_down")).union(
        taken_down.select(*output_cols, F.lit(True))
    )
