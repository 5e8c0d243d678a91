"""Price levels and dispersion. Inputs come from ``cleaning.prepare_dated_sales``."""

import zlib
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parcelworks.functions import is_finite, is_positive_finite
from parcelworks.operators.ordering import (
    exact_median,
    exact_quantiles,
    with_group_positions,
)
from parcelworks.sales.cleaning import prepare_dated_sales, with_unit_price
from parcelworks.workspace import materialize, new_scratch_path, stored

PEER_GROUP_KEYS = ["year", "area_name_en", "property_sub_type_en"]

_YEAR_AND_SUBTYPE = ["year", "property_sub_type_en"]


def price_cube(sales: DataFrame) -> DataFrame:
    """Aggregate sales over a cube of year, subtype and area; a null marks a subtotal.

    Pre-aggregating at the finest grain keeps the cube from expanding each sale into eight rows.
    """
    dimensions = ["year", "property_sub_type_en", "area_name_en"]
    has_unit_price = is_positive_finite("actual_worth") & is_positive_finite(
        "actual_area"
    )
    base_totals = sales.groupBy(*dimensions).agg(
        F.count("*").alias("rows"),
        F.sum("actual_worth").alias("worth"),
        F.sum(F.when(has_unit_price, F.col("actual_worth"))).alias("measured_worth"),
        F.sum(F.when(has_unit_price, F.col("actual_area"))).alias("measured_area"),
    )
    return base_totals.cube(*dimensions).agg(
        F.sum("rows").alias("sales"),
        F.sum("worth").alias("total_worth"),
        (F.sum("worth") / F.sum("rows")).alias("average_sales_price"),
        (F.sum("measured_worth") / F.sum("measured_area")).alias(
            "pooled_worth_per_sqft"
        ),
    )


def compute_unit_price_quartiles(sales: DataFrame) -> DataFrame:
    """Compute exact quartiles of the price per square foot by year, area and subtype."""
    quartiles = {"p25": 0.25, "p50": 0.5, "p75": 0.75}
    priced = with_unit_price(sales)
    return exact_quantiles(
        priced, PEER_GROUP_KEYS, "worth_per_sqft", quartiles, count_as="sales"
    )


def compute_price_benchmarks(sales: DataFrame) -> DataFrame:
    """Compute the exact median price per square foot by year, area and subtype as ``benchmark``."""
    return exact_median(
        with_unit_price(sales), PEER_GROUP_KEYS, "worth_per_sqft", "benchmark"
    )


def get_top_sales(sales: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the ``top_n`` highest-priced sales per area and year, breaking ties by ``row_id``.

    Spark applies the limit within each task before the shuffle, so large areas do not cause skew.
    """
    window = Window.partitionBy("area_name_en", "year").orderBy(
        F.desc("actual_worth"), "row_id"
    )
    rank = F.row_number().over(window).alias("place")
    ranked = sales.select(
        "area_name_en", "year", rank, "row_id", "property_sub_type_en", "actual_worth"
    )
    return ranked.where(F.col("place") <= top_n)


def price_outliers(
    sales: DataFrame,
    *,
    min_peers: int = 5,
    mad_threshold: float = 5.0,
    min_rel_diff: float = 0.3,
) -> DataFrame:
    """Return sales whose price per square foot is an outlier for their year, area and subtype.

    An outlier is more than ``mad_threshold`` median absolute deviations (MADs) from the group
    median. Its relative difference from the median must also exceed ``min_rel_diff``, so small
    differences in low-variance groups are not flagged.
    """
    price = F.col("worth_per_sqft")
    median = F.col("peer_median")
    priced = materialize(
        with_unit_price(sales).select("row_id", *PEER_GROUP_KEYS, price)
    )
    medians = exact_median(
        priced, PEER_GROUP_KEYS, price, "peer_median", count_as="peers"
    )
    eligible_medians = medians.where(F.col("peers") >= min_peers).drop("peers")
    with_median = materialize(priced.join(stored(eligible_medians), PEER_GROUP_KEYS))
    abs_diff = F.abs(price - median)
    mads = exact_median(with_median, PEER_GROUP_KEYS, abs_diff, "peer_deviation")
    return (
        with_median.where(abs_diff > min_rel_diff * median)
        .join(stored(mads), PEER_GROUP_KEYS)
        .where(abs_diff > mad_threshold * F.col("peer_deviation"))
        .select(
            "row_id",
            price,
            median,
            "peer_deviation",
            F.when(price > median, "high").otherwise("low").alias("direction"),
        )
    )


def compare_to_recent_sales(sales: DataFrame, days: int = 180) -> DataFrame:
    """Compare each sale with sales of the same area and subtype in the preceding ``days``.

    The window runs over daily aggregates, so partition size is bounded by the number of dates.
    """
    keys = ["area_name_en", "property_sub_type_en"]
    priced = materialize(
        with_unit_price(sales).select("row_id", *keys, "sale_date", "worth_per_sqft")
    )
    daily = priced.groupBy(*keys, "sale_date").agg(
        F.count("*").alias("sales"), F.sum("worth_per_sqft").alias("prices")
    )
    window = (
        Window.partitionBy(*keys)
        .orderBy(F.unix_date("sale_date"))
        .rangeBetween(-days, -1)
    )
    comparable_count = F.sum("sales").over(window)
    comparables = daily.select(
        *keys,
        "sale_date",
        F.coalesce(comparable_count, F.lit(0)).alias("comparables"),
        (F.sum("prices").over(window) / comparable_count).alias(
            "comparable_worth_per_sqft"
        ),
    )
    # Both sides of this join are shuffled, so AQE can split partitions skewed by high-volume days.
    return priced.join(comparables, [*keys, "sale_date"]).select(
        "row_id",
        "comparables",
        "comparable_worth_per_sqft",
        F.try_divide("worth_per_sqft", "comparable_worth_per_sqft").alias(
            "price_ratio"
        ),
    )


# Sketches and confidence intervals. Inputs come from ``cleaning.prepare_dated_sales``.


def approx_price_quantiles(
    sales: DataFrame,
    percentiles: Sequence[int] = (5, 25, 50, 75, 95, 99),
    rank_error: float = 0.001,
) -> DataFrame:
    """Compute approximate price percentiles per year and subtype, and per subtype (null year)."""
    probabilities = [percentile / 100 for percentile in percentiles]
    groups = (
        sales.where(is_finite("actual_worth"))
        .groupingSets([_YEAR_AND_SUBTYPE, ["property_sub_type_en"]], *_YEAR_AND_SUBTYPE)
        .agg(
            F.count("*").alias("sales"),
            F.percentile_approx(
                "actual_worth", probabilities, int(1 / rank_error)
            ).alias("worths"),
        )
    )
    percentile_entries = F.explode(
        F.map_from_arrays(F.lit(list(percentiles)), "worths")
    )
    exploded = groups.select("*", percentile_entries.alias("percentile", "worth"))
    return exploded.select(*_YEAR_AND_SUBTYPE, "percentile", "sales", "worth")


def property_sketches(sales: DataFrame, log2_buckets: int = 14) -> DataFrame:
    """Compute a sale count and a HyperLogLog sketch of property IDs per area and year.

    By default a sketch takes at most 8 KiB and has a standard error of 0.8%.
    """
    sales_with_id = sales.where(F.col("property_id").isNotNull())
    return sales_with_id.groupBy("area_name_en", "year").agg(
        F.count("*").alias("sales"),
        F.hll_sketch_agg("property_id", log2_buckets).alias("sketch"),
    )


def estimate_distinct_properties(sketches: DataFrame) -> DataFrame:
    """Merge ``property_sketches`` into estimates per area and year, area, year and overall."""
    return sketches.cube("area_name_en", "year").agg(
        F.sum("sales").alias("sales"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("properties"),
    )


def _sample_median_positions(
    group_sizes: DataFrame, num_resamples: int, seed: int
) -> DataFrame:
    """Sample the positions of each resample's two middle values in the sorted group.

    A resample selects position ceil(n * u) for each of n uniform draws u. Their k-th order
    statistic follows Beta(k, n - k + 1), so it can be sampled directly. Resample 0 is the
    original group.
    """

    def sample_positions(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for year, subtype, n in batch.itertuples(index=False):
                rng = np.random.default_rng([seed, year, zlib.crc32(subtype.encode())])
                k = (n + 1) // 2
                lower = upper = rng.beta(k, n - k + 1, num_resamples)
                if n % 2 == 0:
                    upper = lower + (1 - lower) * rng.beta(1, n - k, num_resamples)
                positions = (
                    np.ceil(n * np.column_stack([lower, upper]))
                    .clip(1, n)
                    .astype("int64")
                )
                yield pd.DataFrame(
                    {
                        "year": year,
                        "property_sub_type_en": subtype,
                        "resample": np.arange(num_resamples + 1).repeat(2),
                        "position": np.append([k, n // 2 + 1], positions),
                    }
                )

    return group_sizes.mapInPandas(
        sample_positions,
        "year int, property_sub_type_en string, resample int, position bigint",
    )


def bootstrap_median_prices(
    sales: DataFrame, *, resamples: int = 1000, min_sales: int = 30, seed: int = 42
) -> DataFrame:
    """Compute the median price per square foot and its 95% bootstrap interval by year and subtype.

    Resamples are never materialized: sales are ranked once, and each resample looks up two ranks.
    """
    priced = with_unit_price(sales).select(
        *_YEAR_AND_SUBTYPE, "worth_per_sqft", "row_id"
    )
    priced = materialize(priced)
    groups = (
        priced.groupBy(*_YEAR_AND_SUBTYPE).count().where(F.col("count") >= min_sales)
    )
    medians = (
        with_group_positions(priced, _YEAR_AND_SUBTYPE, ["worth_per_sqft", "row_id"])
        .join(
            _sample_median_positions(groups, resamples, seed),
            [*_YEAR_AND_SUBTYPE, "position"],
        )
        .groupBy(*_YEAR_AND_SUBTYPE, F.col("group_size").alias("sales"), "resample")
        .agg(F.avg("worth_per_sqft").alias("median"))
    )
    resampled_median = F.when(F.col("resample") > 0, F.col("median"))
    return medians.groupBy(*_YEAR_AND_SUBTYPE, "sales").agg(
        F.min_by("median", "resample").alias("median_worth_per_sqft"),
        F.percentile(resampled_median, 0.025).alias("lower_bound"),
        F.percentile(resampled_median, 0.975).alias("upper_bound"),
    )


# Job entry points that read their input tables from a data directory.


def run_price_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sale counts and prices by year, subtype and area, with all subtotals."""
    valuations = spark.read.parquet(f"{data_dir}/valuations.parquet")
    return price_cube(prepare_dated_sales(valuations))


def run_unit_price_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact quartiles of the price per square foot by year, area and subtype."""
    valuations = spark.read.parquet(f"{data_dir}/valuations.parquet")
    return compute_unit_price_quartiles(prepare_dated_sales(valuations))


def run_top_sales_by_area_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three highest-priced sales per area and year."""
    valuations = spark.read.parquet(f"{data_dir}/valuations.parquet")
    return get_top_sales(prepare_dated_sales(valuations))


def run_price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find price outliers per peer group, such as digit errors or sizes given in square metres."""
    valuations = spark.read.parquet(f"{data_dir}/valuations.parquet")
    return price_outliers(prepare_dated_sales(valuations))


def run_sale_vs_recent_comparables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each sale with sales of the same area and subtype in the preceding 180 days."""
    valuations = spark.read.parquet(f"{data_dir}/valuations.parquet")
    return compare_to_recent_sales(prepare_dated_sales(valuations))


def run_approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate price percentiles by year and subtype, and by subtype over all years."""
    valuations = spark.read.parquet(f"{data_dir}/valuations.parquet")
    return approx_price_quantiles(prepare_dated_sales(valuations))


def run_approx_distinct_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct properties by area and year, merging persisted sketches for the totals."""
    valuations = spark.read.parquet(f"{data_dir}/valuations.parquet")
    path = new_scratch_path(spark, "property-sketches")
    property_sketches(prepare_dated_sales(valuations)).write.parquet(path)
    return estimate_distinct_properties(spark.read.parquet(path))


def run_median_price_bootstrap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute yearly median prices per square foot by subtype, with 95% bootstrap intervals."""
    valuations = spark.read.parquet(f"{data_dir}/valuations.parquet")
    return bootstrap_median_prices(prepare_dated_sales(valuations))
