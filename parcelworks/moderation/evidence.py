"""Moderation features that measure how far a listing deviates from its peers.

Data entry errors are large outliers, so coarse medians detect them. Bait is only slightly
underpriced and falls within the normal variance of a location's rents. Each listing therefore also
gets a *fair rent*, estimated from a regression on its attributes and its building's rent level.
"""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelworks.functions import (
    MIXED_LAYOUTS,
    to_ecef,
    great_circle_distance_m,
    positive_finite_or_null,
    is_valid_coordinate,
    is_positive_finite,
    parse_date,
    tidy,
    normalize_key,
)
from parcelworks.moderation.reviews import advert_key
from parcelworks.operators.frames import null_nans, value_counts
from parcelworks.operators.regression import fit_within_groups
from parcelworks.workspace import stored

# A rent that deviates from its location's median by this factor is treated as a data entry error
# and excluded from the fair rent model.
SLIP_FACTOR = 2.5
# Shrinkage prior: the advert count at which the building and location means get equal weight.
BUILDING_PRIOR = 3.0
# Number of most frequent types and furnishings with their own coefficient; the rest share one.
COMMON_VALUES = 16

_HOME = ["address", "beds", "log_size"]
_MAX_ROOMS = 100


def with_shuffle_hash_hint(df: DataFrame) -> DataFrame:
    """Hint a shuffle hash join for a narrow table whose size grows with the number of listings.

    This avoids broadcasting it through the driver and sorting the wider side, which could spill.
    """
    return df.hint("shuffle_hash")


def _building_key(name: Column) -> Column:
    return F.xxhash64("location", name)


def _prepare_listing_features(listings: DataFrame) -> DataFrame:
    """Log-transform valid rents and sizes, and flag invalid values.

    ``advert``, ``home`` and ``building`` are 64-bit hash keys, to avoid shuffling address strings.
    """
    log_rent, log_size, log_stated_rate = (
        F.log(positive_finite_or_null(name))
        for name in ("rent", "area_in_sqft", "rent_per_sqft")
    )
    payments_per_year = F.when(tidy("frequency") == "Monthly", 12).otherwise(1)
    features = null_nans(listings).select(
        "row_id",
        F.xxhash64(F.to_json(advert_key(listings))).alias("advert"),
        "beds",
        F.col("baths").cast("double"),
        log_size.alias("log_size"),
        (log_rent - log_size + F.log(payments_per_year)).alias("log_rate"),
        (log_stated_rate - log_rent + log_size).alias("stated_rate_gap"),
        (~is_positive_finite("rent")).alias("impossible_rent"),
        (~is_positive_finite("area_in_sqft")).alias("impossible_size"),
        (~is_valid_coordinate()).alias("off_map"),
        (F.unix_date(parse_date("posted_date", MIXED_LAYOUTS)) / 365.25).alias("years"),
        F.coalesce(tidy(F.substring_index("address", ",", 1)), F.lit("")).alias(
            "building"
        ),
        *(
            F.when(is_valid_coordinate(), F.col(axis)).alias(axis)
            for axis in ("latitude", "longitude")
        ),
        *(
            normalize_key(name).alias(name)
            for name in ("address", "location", "type", "furnishing")
        ),
    )
    has_null_key = F.isnull("address") | F.isnull("beds") | F.isnull("log_size")
    home_key = F.when(~has_null_key, F.xxhash64(*_HOME))
    hash_keys = {"home": home_key, "building": _building_key(F.col("building"))}
    return features.withColumns(hash_keys).drop("address")


def _group_medians(
    listings: DataFrame, key: str, values: Mapping[str, Column]
) -> DataFrame:
    """Compute group medians, null with fewer than five values. Rounding bounds per-task state."""
    medians = (
        F.when(F.count(value) >= 5, F.median(F.round(value, 3))).alias(f"usual_{name}")
        for name, value in values.items()
    )
    return listings.groupBy(key).agg(*medians)


def _with_peer_deviations(listings: DataFrame) -> DataFrame:
    baths = F.when(F.col("baths").between(0, _MAX_ROOMS), F.col("baths"))
    location_cols = {
        name: F.col(name) for name in ("log_rate", "latitude", "longitude")
    }
    medians_by_key = {
        "beds": _group_medians(
            listings, "beds", {"log_size": F.col("log_size"), "baths": baths}
        ),
        "location": _group_medians(listings, "location", location_cols),
    }
    for key, medians in medians_by_key.items():
        listings = listings.join(stored(medians), key, "left")
    centre = to_ecef("usual_latitude", "usual_longitude")
    return listings.withColumns(
        {
            "rent_gap": F.col("log_rate") - F.col("usual_log_rate"),
            "size_gap": F.col("log_size") - F.col("usual_log_size"),
            "bath_gap": F.col("baths") - F.col("usual_baths"),
            "distance_m": great_circle_distance_m(
                to_ecef("latitude", "longitude"), centre
            ),
        }
    )


def _fit_attribute_effects(training_rows: DataFrame, weight: Column) -> Column:
    """Regress log rate on size, bedrooms, date, type and furnishing with location fixed effects."""
    beds = F.when(F.col("beds").between(0, _MAX_ROOMS), F.col("beds"))
    numeric_cols = [F.col("log_size"), beds, F.col("years")]
    means = training_rows.agg(
        *(F.round(F.avg(column), 2) for column in numeric_cols)
    ).first()
    features = [
        F.zeroifnull(column - mean) for column, mean in zip(numeric_cols, means)
    ]
    for name in ("type", "furnishing"):
        top_values = value_counts(training_rows, name).take(COMMON_VALUES)
        features += [F.col(name).eqNullSafe(row[0]) for row in top_values]
    features = [feature.cast("double") for feature in features]
    feature_map = F.map_from_arrays(
        F.lit(list(range(len(features)))), F.array(*features)
    )
    fit = fit_within_groups(
        training_rows, "location", feature_map, len(features), F.col("log_rate"), weight
    )
    return sum(
        feature * coef
        for feature, coef in zip(features, fit.coefficients.round(4).tolist())
    )


def _aggregate_adverts(listings: DataFrame) -> DataFrame:
    """Return one row per advert with ``building``, ``advert_postings`` and ``home_postings``."""
    key_aggs = (F.min(name).alias(name) for name in ("home", "building"))
    adverts = stored(
        listings.groupBy("advert").agg(F.count("*").alias("advert_postings"), *key_aggs)
    )
    home_counts = adverts.groupBy("home").agg(
        F.sum("advert_postings").alias("home_postings")
    )
    return adverts.join(
        with_shuffle_hash_hint(stored(home_counts)), "home", "left"
    ).drop("home")


def _fair_rent_training_rows(listings: DataFrame, adverts: DataFrame) -> DataFrame:
    """Select fair rent training rows, weighted so each advert counts once despite reposts."""
    reposted = adverts.filter(F.col("advert_postings") > 1).select(
        "advert", "advert_postings"
    )
    weight = 1 / F.coalesce("advert_postings", F.lit(1))
    return listings.join(with_shuffle_hash_hint(reposted), "advert", "left").select(
        *(
            "location",
            "building",
            "log_rate",
            "log_size",
            "beds",
            "years",
            "type",
            "furnishing",
        ),
        weight.alias("weight"),
    )


def _estimate_fair_levels(training_rows: DataFrame, level: Column) -> DataFrame:
    """Estimate the ``fair`` level of each ``building``, shrunk towards its location's mean."""
    buildings = stored(
        training_rows.groupBy("location", "building").agg(
            F.sum(F.col("weight") * level).alias("total"),
            F.sum("weight").alias("adverts"),
        )
    )
    location_mean = (F.sum("total") / F.sum("adverts")).alias("around")
    shrunk_mean = (F.col("total") + BUILDING_PRIOR * F.col("around")) / (
        F.col("adverts") + BUILDING_PRIOR
    )
    fair_level = F.when(
        F.col("building") == _building_key(F.lit("")), F.col("around")
    ).otherwise(shrunk_mean)
    joined = buildings.join(
        stored(buildings.groupBy("location").agg(location_mean)), "location"
    )
    return joined.select("building", fair_level.alias("fair"))


def _with_postings_and_discount(listings: DataFrame, adverts: DataFrame) -> DataFrame:
    has_plausible_rent = F.abs("rent_gap") < math.log(SLIP_FACTOR)
    training_rows = stored(
        _fair_rent_training_rows(listings.filter(has_plausible_rent), adverts)
    )
    level = F.col("log_rate") - _fit_attribute_effects(training_rows, F.col("weight"))
    advert_stats = adverts.join(
        with_shuffle_hash_hint(stored(_estimate_fair_levels(training_rows, level))),
        "building",
        "left",
    )
    with_level = listings.withColumn("level", F.when(has_plausible_rent, level))
    joined = with_level.join(
        with_shuffle_hash_hint(advert_stats.drop("building")), "advert", "left"
    )
    # Round to remove floating-point noise from Spark's nondeterministic summation order.
    return joined.withColumn("discount", F.round(F.col("fair") - F.col("level"), 4))


def build_listing_evidence(listings: DataFrame) -> DataFrame:
    """Compute the following metrics for each raw listing, null where unavailable.

    - ``discount``: log ratio of fair rent to asking rent, unless the asking rent is an outlier.
    - ``rent_gap``, ``size_gap``, ``stated_rate_gap``: log ratios of annual rent per square foot to
      the location median, of size to the median for the bedroom count, and of the portal's stated
      rent per square foot to the computed one.
    - ``baths``, ``bath_gap``: bathroom count and its deviation from the median for the bedroom
      count.
    - ``distance_m``: distance from the location's centre.
    - ``impossible_rent``, ``impossible_size``, ``off_map``: the value is present but invalid.
    - ``home_postings``, ``advert_postings``: posting counts for the home and for this ``advert``.

    Groups are aggregated map-side and joined back as stored tables, so very large groups are safe.
    Advert-level values are combined first, so the listing metrics are shuffled only once.
    """
    features = stored(_prepare_listing_features(listings))
    return _with_postings_and_discount(
        _with_peer_deviations(features), stored(_aggregate_adverts(features))
    ).select(
        *("row_id", "advert", "discount", "rent_gap", "size_gap", "stated_rate_gap"),
        *(
            "baths",
            "bath_gap",
            "distance_m",
            "impossible_rent",
            "impossible_size",
            "off_map",
        ),
        *("home_postings", "advert_postings"),
    )
