"""Rent reports: city summaries, benchmarks, percentile ranks and sigma-clipped averages."""

import math
from collections.abc import Callable, Sequence
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelworks.functions import is_finite, is_positive_finite, tidy
from parcelworks.operators.frames import bottom_k, first_per_key
from parcelworks.operators.ordering import (
    exact_quantiles,
    with_group_positions,
    rank_distinct_values,
)
from parcelworks.rentals.cleaning import (
    city_rentals,
    prepare_market_listings,
    run_city_rentals,
)
from parcelworks.workspace import materialize

PEER_GROUP_KEYS = ["location", "type", "beds"]

_CLIP_RESULT_SCHEMA = (
    "settled boolean, steps int, kept bigint, mean double, low double, high double"
)

LISTING_SEARCH = """
    SELECT row_id, address, location, beds, rent
    FROM rental_data
    WHERE rent BETWEEN ? AND ? AND beds >= ? AND contains(location, ?)
"""


# Asking rent reports. Each function takes the output of ``cleaning.prepare_market_listings``.


def rent_benchmarks(listings: DataFrame) -> DataFrame:
    """Compute the exact median rent and average unit rents by location, type and bedrooms."""
    rate_cols = ["rent_per_sqft", "rent_per_bed", "rent_per_bath"]
    sum_exprs = {f"total_{c}": F.col(c) for c in rate_cols}
    sum_exprs |= {f"with_{c}": F.col(c).isNotNull().cast("int") for c in rate_cols}
    group_stats = exact_quantiles(
        listings,
        PEER_GROUP_KEYS,
        "rent",
        {"median_rent": 0.5},
        count_as="listings",
        sums=sum_exprs,
    )
    avg_exprs = (
        F.try_divide(f"total_{c}", f"with_{c}").alias(f"avg_{c}") for c in rate_cols
    )
    return group_stats.select(*PEER_GROUP_KEYS, "listings", "median_rent", *avg_exprs)


def rent_percentile_ranks(listings: DataFrame) -> DataFrame:
    """Compute each listing's exact share of lower rents, overall and by location and bedrooms."""
    peer_keys = ["location", "beds"]
    rents = materialize(listings.select("row_id", *peer_keys, "rent"))
    share_below = F.col("rows_below") / F.col("group_size")
    decile_index = F.call_function("div", 10 * F.col("rows_below"), F.col("group_size"))
    market_ranks = rank_distinct_values(rents, [], "rent").select(
        "rent",
        share_below.alias("market_share_below"),
        (1 + decile_index).cast("int").alias("market_decile"),
    )
    peer_ranks = rank_distinct_values(rents, peer_keys, "rent").withColumns(
        {"peers": F.col("group_size"), "peer_share_below": share_below}
    )
    ranks = peer_ranks.join(market_ranks, "rent").alias("ranks")
    join_cond = [
        F.col(f"own.{k}").eqNullSafe(F.col(f"ranks.{k}")) for k in [*peer_keys, "rent"]
    ]
    ranked = rents.alias("own").join(ranks, join_cond)
    return ranked.select(
        "row_id", "market_share_below", "market_decile", "peers", "peer_share_below"
    )


def furnishing_premium(listings: DataFrame) -> DataFrame:
    """Compare furnished with unfurnished rents of the same type and bedrooms, per location."""
    furnished_rent, unfurnished_rent = (
        F.when(F.col("furnishing") == kind, F.col("rent"))
        for kind in ("Furnished", "Unfurnished")
    )
    peer_stats = (
        listings.where(is_finite("rent"))
        .dropna(subset=PEER_GROUP_KEYS)
        .groupBy(*PEER_GROUP_KEYS)
        .agg(
            F.count(furnished_rent).alias("with"),
            F.count(unfurnished_rent).alias("without"),
            (F.avg(furnished_rent) / F.avg(unfurnished_rent)).alias("ratio"),
        )
    )
    return (
        peer_stats.where(F.col("ratio").isNotNull())
        .groupBy("location")
        .agg(
            F.count("*").alias("matched_cells"),
            F.sum("with").alias("furnished"),
            F.sum("without").alias("unfurnished"),
            (F.sum(F.col("ratio") * F.col("with")) / F.sum("with")).alias(
                "premium_factor"
            ),
        )
    )


def stratified_sample(
    listings: DataFrame, one_in: int = 10, seed: int = 42
) -> DataFrame:
    """Sample one in ``one_in`` listings per location (at least one) and add a sampling ``weight``.

    Sampling uses a seeded hash of ``row_id``, so it is independent of input order and partitioning.
    """
    columns = ["row_id", "location", "type", "beds", "rent", "latitude", "longitude"]
    hashed = materialize(
        listings.select(*columns, F.xxhash64(F.lit(seed), "row_id").alias("lot"))
    )
    sample_size = F.ceil(F.col("group_size") / one_in)
    return (
        with_group_positions(hashed, ["location"], ["lot", "row_id"])
        .where(F.col("position") <= sample_size)
        .select(*columns, (F.col("group_size") / sample_size).alias("weight"))
    )


# Iterative sigma clipping to convergence, for groups of any size.
#
# Clipping only removes a group's lowest and highest values, so a task receives both tails in full
# but only summary statistics for the inner values. It iterates while the clipping bounds stay
# within the tails. If a bound reaches the inner values, the group needs another Spark pass.


def _make_clip_udf(sigmas: float) -> Callable[..., Column]:
    """Build the clipping UDF as a closure, so that executors need not import this package."""

    def clip_group(
        tails, inner_count, inner_mean, inner_variance, inner_min, inner_max
    ):
        inner_extrema = [inner_min, inner_max] if inner_count else []
        iterations = 0
        while True:
            values = np.append(tails, inner_extrema)
            min_value = values.min()
            max_value = values.max()
            count = len(tails) + inner_count
            if min_value == max_value:
                return True, iterations, count, min_value, min_value, max_value
            mean = (tails.sum() + inner_count * inner_mean) / count
            inner_sum_squares = inner_count * (
                inner_variance + (inner_mean - mean) ** 2
            )
            stddev = math.sqrt(
                (((tails - mean) ** 2).sum() + inner_sum_squares) / (count - 1)
            )
            lower_bound = mean - sigmas * stddev
            upper_bound = mean + sigmas * stddev
            is_outlier = (values < lower_bound) | (values > upper_bound)
            if not is_outlier.any():
                return True, iterations, count, mean, min_value, max_value
            iterations += 1
            if is_outlier[len(tails) :].any():
                return False, iterations, count, mean, lower_bound, upper_bound
            tails = tails[~is_outlier[: len(tails)]]

    @F.pandas_udf(_CLIP_RESULT_SCHEMA)
    def clip_groups(tails: pd.Series, inner_stats: pd.DataFrame) -> pd.DataFrame:
        stats = inner_stats.fillna(0).itertuples(index=False)
        return pd.DataFrame(
            [clip_group(np.sort(vals), *row) for vals, row in zip(tails, stats)]
        )

    return clip_groups


def _clip_pass(
    df: DataFrame, keys: Sequence[str], sigmas: float, tail: int
) -> DataFrame:
    position = F.col("position")
    in_tail = (position <= tail) | (position > F.col("group_size") - tail)
    inner_value = F.when(~in_tail, F.col("value"))
    inner_aggs = (
        agg_fn(inner_value) for agg_fn in (F.count, F.avg, F.var_pop, F.min, F.max)
    )
    group_stats = (
        with_group_positions(df, keys, ["value", "id"])
        .groupBy(*keys)
        .agg(
            F.collect_list(F.when(in_tail, F.col("value"))).alias("tails"),
            F.struct(*inner_aggs).alias("inner"),
            F.coalesce(F.max("total"), F.count("*")).alias("total"),
            F.max("steps").alias("earlier_steps"),
        )
    )
    clipped = group_stats.withColumn(
        "outcome", _make_clip_udf(sigmas)("tails", "inner")
    )
    return (
        clipped.select(*keys, "total", "earlier_steps", "outcome.*")
        .withColumn("steps", F.col("steps") + F.col("earlier_steps"))
        .drop("earlier_steps")
    )


def sigma_clip(
    df: DataFrame,
    keys: Sequence[str],
    value_column: str,
    id_column: str,
    *,
    sigmas: float = 3.0,
    tail: int = 4096,
) -> DataFrame:
    """Iteratively drop values over ``sigmas`` sample standard deviations from their group's mean.

    Values must be finite. Runs to convergence and returns, per group, the ``kept`` and
    ``discarded`` counts, the number of iterations that dropped values (``steps``), and the
    ``mean``, ``low`` and ``high`` of the remaining values. ``tail`` limits how many values from
    each end of a group a task holds in memory; it does not affect the result.
    """
    if sigmas < 1:
        raise ValueError("clipping at under one standard deviation can empty a group")
    remaining = df.select(
        *keys,
        F.col(value_column).alias("value"),
        F.col(id_column).alias("id"),
        F.lit(None).cast("long").alias("total"),
        F.lit(0).alias("steps"),
    )
    join_cond = [F.col(f"own.{k}").eqNullSafe(F.col(f"limits.{k}")) for k in keys]
    converged_dfs = []
    while True:
        remaining = materialize(remaining)
        pass_result = materialize(_clip_pass(remaining, keys, sigmas, tail))
        converged_dfs.append(pass_result.where(F.col("settled")))
        unconverged = pass_result.where(~F.col("settled"))
        if unconverged.isEmpty():
            break
        remaining = (
            remaining.drop("total", "steps")
            .alias("own")
            .join(unconverged.alias("limits"), join_cond)
            .where(F.col("value").between(F.col("low"), F.col("high")))
            .select("own.*", "total", "steps")
        )
    discarded_count = (F.col("total") - F.col("kept")).alias("discarded")
    group_stats = reduce(DataFrame.union, converged_dfs)
    return group_stats.select(
        *keys, "kept", discarded_count, "steps", "mean", "low", "high"
    )


# Exploratory rent reports. Each function takes the output of ``cleaning.city_rentals``.
#
# The input still contains duplicates and zero rents, as these reports are used to choose the
# minimum rent threshold (the rent floor).


def rent_summary_by_city(rentals: DataFrame) -> DataFrame:
    """Compute the listing count and the average, minimum and maximum rent per city."""
    return rentals.groupBy("city").agg(
        F.count("*").alias("num_listings"),
        F.round(F.avg("rent"), 0).alias("avg_rent"),
        F.round(F.avg("rent_per_sqft"), 2).alias("avg_rent_psf"),
        F.min("rent").alias("min_rent"),
        F.max("rent").alias("max_rent"),
    )


def average_rent(rentals: DataFrame) -> DataFrame:
    """Return the overall average yearly rent as a single row."""
    return rentals.agg(F.avg("rent").alias("average_rent_per_year"))


def lowest_rent_levels(
    rentals: DataFrame, levels: int = 30, order_by: Sequence[str] = ("row_id",)
) -> DataFrame:
    """Return the lowest distinct rents, nulls first, each with its first listing and a ``count``.

    The levels are selected using only the rent column, so full rows are aggregated only for the
    matching listings.
    """
    lowest_rents = bottom_k(rentals.select("rent").distinct(), ["rent"], levels)
    join_cond = F.col("rent").eqNullSafe(F.col("_level"))
    matched = rentals.join(
        F.broadcast(lowest_rents.toDF("_level")), join_cond, "left_semi"
    )
    return bottom_k(
        first_per_key(matched, ["rent"], order_by, count_as="count"), ["rent"], levels
    )


def rent_floor_bands(
    rentals: DataFrame, width: int = 5_000, cap: int = 200_000
) -> DataFrame:
    """Count listings per rent band, with the count and average rent at or above each band start."""
    rent = F.col("rent")
    bands = (
        rentals.where(is_finite(rent) & (rent >= 0))
        .groupBy(F.least(rent - rent % width, F.lit(cap)).cast("long").alias("band"))
        .agg(F.count("*").alias("rows"), F.sum(rent).alias("rents"))
    )
    # Each band contributes to every threshold up to its own start. Adding an empty top band
    # ensures that all thresholds appear in the output.
    empty_top_band = rentals.sparkSession.range(cap, cap + 1, numPartitions=1).select(
        F.col("id").alias("band"), F.lit(0).alias("rows")
    )
    thresholds = bands.unionByName(empty_top_band, allowMissingColumns=True).withColumn(
        "band_start", F.explode(F.sequence(F.lit(0), "band", F.lit(width)))
    )
    band_count = F.when(F.col("band") == F.col("band_start"), F.col("rows")).otherwise(
        0
    )
    return thresholds.groupBy("band_start").agg(
        F.sum(band_count).alias("listings"),
        F.sum("rows").alias("listings_kept"),
        F.try_divide(F.sum("rents"), F.sum("rows")).alias("avg_rent_kept"),
    )


def compute_sigma_clipped_rents(rentals: DataFrame, sigmas: float = 3.0) -> DataFrame:
    """Average rents by location and bedrooms after removing outliers by sigma clipping."""
    priced = rentals.where(is_positive_finite("rent")).withColumn(
        "location", tidy("location")
    )
    return sigma_clip(
        priced, ["location", "beds"], "rent", "row_id", sigmas=sigmas
    ).toDF(
        "location",
        "beds",
        "kept",
        "discarded",
        "rounds",
        "avg_rent",
        "min_rent",
        "max_rent",
    )


# Job entry points that read tables from a data directory.


def run_rent_summary_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the count and average, minimum and maximum rent of the staged rentals per city."""
    listings = spark.read.parquet(f"{data_dir}/rental_listings.parquet")
    return rent_summary_by_city(city_rentals(listings))


def run_lowest_rent_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the 30 lowest distinct rents with counts and examples, to spot placeholder values."""
    listings = spark.read.parquet(f"{data_dir}/rental_listings.parquet")
    return lowest_rent_levels(city_rentals(listings))


def run_average_rent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the city's average yearly rent in USD, before applying the rent floor."""
    listings = spark.read.parquet(f"{data_dir}/rental_listings.parquet")
    return average_rent(city_rentals(listings))


def run_rental_sql_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query ``rental_data`` by rent range, minimum bedrooms and location substring."""
    run_city_rentals(spark, data_dir)
    return spark.sql(LISTING_SEARCH, args=[20_000, 60_000, 2, "'s"])


def run_rent_floor_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a histogram of the city's rents, showing the effect of each candidate rent floor."""
    listings = spark.read.parquet(f"{data_dir}/rental_listings.parquet")
    return rent_floor_bands(city_rentals(listings))


def run_sigma_clipped_rents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report average rents by location and bedrooms, using sigma clipping instead of a floor."""
    listings = spark.read.parquet(f"{data_dir}/rental_listings.parquet")
    return compute_sigma_clipped_rents(city_rentals(listings))


def run_rent_benchmarks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report median rent and average rent per sqft, bed and bath by location, type and bedrooms."""
    listings = spark.read.parquet(f"{data_dir}/rental_listings.parquet")
    return rent_benchmarks(prepare_market_listings(listings))


def run_rent_percentile_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each listing's rent percentile rank in the market and in its local peer group."""
    listings = spark.read.parquet(f"{data_dir}/rental_listings.parquet")
    return rent_percentile_ranks(prepare_market_listings(listings))


def run_furnishing_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the rent premium of furnished over comparable unfurnished listings, by location."""
    listings = spark.read.parquet(f"{data_dir}/rental_listings.parquet")
    return furnishing_premium(prepare_market_listings(listings))


def run_dashboard_listing_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic, weighted 10% sample of clean listings, stratified by location."""
    listings = spark.read.parquet(f"{data_dir}/rental_listings.parquet")
    return stratified_sample(prepare_market_listings(listings))
