"""Heuristic scores for likely bait or mistyped listings, for a portal with no reviews yet.

Each signal measures a listing's deviation from its peers, scaled so that 1 is the anomaly
threshold. Signals are combined as independent probabilities (noisy-OR): one strong signal is
enough, and weak ones accumulate. Once reviews exist, ``classifier`` learns the weights instead.
"""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelworks.moderation.evidence import SLIP_FACTOR, build_listing_evidence

# Thresholds at which each signal alone yields a score of 0.5.
SIZE_FACTOR = 2.5
STATED_RATE_FACTOR = 1.25
BAIT_FACTOR = 1.3
ROOM_DIFFERENCE = 3
DISTANCE_THRESHOLD_M = 10_000
POSTINGS_THRESHOLD = 10
# Bait is reposted to stay at the top of the results, so reposting adds at most this much strength.
_RENEWAL = 0.7
# Signal strength for an invalid rent, size or position.
_IMPOSSIBLE = 2.0


def _signal_columns() -> dict[str, Column]:
    def scale_deviation(gap_col: str, factor: float) -> Column:
        return F.abs(gap_col) / math.log(factor)

    def override_if_invalid(flag_col: str, strength: Column) -> Column:
        return F.when(F.col(flag_col), _IMPOSSIBLE).otherwise(strength)

    repost_penalty = _RENEWAL * (1 - 1 / F.col("advert_postings"))
    no_bath = (F.col("baths") < 1).cast("double")
    return {
        "rent": override_if_invalid(
            "impossible_rent", scale_deviation("rent_gap", SLIP_FACTOR)
        ),
        "size": override_if_invalid(
            "impossible_size", scale_deviation("size_gap", SIZE_FACTOR)
        ),
        "stated_rate": scale_deviation("stated_rate_gap", STATED_RATE_FACTOR),
        "rooms": F.greatest(F.abs("bath_gap") / ROOM_DIFFERENCE, no_bath),
        "position": override_if_invalid(
            "off_map", F.col("distance_m") / DISTANCE_THRESHOLD_M
        ),
        "reposting": F.col("home_postings") / POSTINGS_THRESHOLD,
        "lure": F.zeroifnull("discount") / math.log(BAIT_FACTOR) + repost_penalty,
    }


def _doubt(strength: Column) -> Column:
    """Map a signal strength to a score in [0, 1] that rises steeply around 1. Null maps to 0."""
    return 1 - 1 / (1 + F.pow(F.greatest(strength, F.lit(0)), 4))


def score_suspicious_listings(listings: DataFrame) -> DataFrame:
    """Return a ``score`` in [0, 1], the ``main_signal`` and per-signal scores for each raw listing.

    The signals are annual rent per square foot versus the location median, size and bathrooms
    versus homes with the same bedroom count, the portal's stated rate versus rent divided by size,
    distance from the location's centre, the home's posting count, and a discount to fair rent
    combined with unchanged reposts. Missing values do not increase the score.
    """
    signal_scores = {
        f"{name}_doubt": _doubt(strength)
        for name, strength in _signal_columns().items()
    }
    strongest_index = F.array_position(
        F.array(*signal_scores), F.greatest(*signal_scores)
    ).cast("int")
    return (
        build_listing_evidence(listings)
        .withColumns(signal_scores)
        .select(
            "row_id",
            (1 - math.prod(1 - F.col(name) for name in signal_scores)).alias("score"),
            F.element_at(F.lit(list(_signal_columns())), strongest_index).alias(
                "main_signal"
            ),
            *signal_scores,
        )
    )


# Job entry points that read their input tables from a data directory.


def run_suspicious_listing_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how likely each listing is to be bait or mistyped, with a per-signal breakdown."""
    listings = spark.read.parquet(f"{data_dir}/rental_listings.parquet")
    return score_suspicious_listings(listings)
