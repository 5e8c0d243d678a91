"""Validate moderator reviews, resolve the latest verdicts and define the advert grouping key."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelworks.functions import as_column, nan_to_null, columns_except
from parcelworks.operators.frames import last_per_key
from parcelworks.rentals.cleaning import POSTING_COLUMNS

GENUINE = "genuine"
# Verdicts that trigger a takedown: a bait advert, or an incorrect value or map pin.
OFFENCES = ("bait", "mistyped")
VERDICTS = (GENUINE, *OFFENCES)
# Sort order for reviews; the last review takes precedence.
REVIEW_ORDER = ("reviewed_at", "review_id")


def advert_key(listings: DataFrame) -> Column:
    """Build a struct of the columns shared by all postings of an advert, treating NaN as null."""
    dtypes = dict(listings.dtypes)
    fields = (
        (
            nan_to_null(name)
            if dtypes[name] in ("float", "double")
            else as_column(name)
        ).alias(name)
        for name in columns_except(listings, ["row_id", *POSTING_COLUMNS])
    )
    return F.struct(*fields)


def has_verdict() -> Column:
    """Return a null-safe check that the raw verdict exactly matches one of ``VERDICTS``."""
    return F.col("verdict").isin(*VERDICTS).eqNullSafe(True)


def get_latest_verdicts(reviews: DataFrame) -> DataFrame:
    """Return each posting's latest review with a valid verdict, however many reviews it has."""
    valid_reviews = reviews.filter(has_verdict() & F.col("row_id").isNotNull())
    verdicts = valid_reviews.select("row_id", *REVIEW_ORDER, "verdict")
    return last_per_key(verdicts, ["row_id"], REVIEW_ORDER)


def unusable_reviews(reviews: DataFrame, listings: DataFrame) -> DataFrame:
    """Return the reviews that fail validation, each with the first ``reason`` that applies."""
    postings = listings.select(F.col("row_id").alias("posting"))
    reason = (
        F.when(F.col("row_id").isNull(), "no_posting")
        .when(F.col("posting").isNull(), "unknown_posting")
        .when(~has_verdict(), "no_verdict")
    )
    joined = reviews.join(postings, F.col("row_id") == F.col("posting"), "left")
    return joined.withColumn("reason", reason).dropna(subset="reason").drop("posting")
