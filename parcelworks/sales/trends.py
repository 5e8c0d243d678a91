"""Price trends over time. Inputs come from ``cleaning.prepare_dated_sales``.

Sales are reduced to one row per key and day, month, quarter or year before any window function,
so window partition size is bounded by the number of periods, regardless of sales volume.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parcelworks.functions import is_positive_finite
from parcelworks.operators.frames import forward_fill, lag_by_period, last_per_key
from parcelworks.operators.ordering import exact_median, rank_distinct_values
from parcelworks.sales.cleaning import prepare_dated_sales, with_unit_price
from parcelworks.workspace import materialize

DAYS_PER_YEAR = 365.25


def compute_area_price_growth(sales: DataFrame) -> DataFrame:
    """Compute the year-over-year growth factor of each area's average price and rank the areas."""
    price = F.col("average_sales_price")
    yearly = (
        sales.filter(is_positive_finite("actual_worth"))
        .groupBy("area_name_en", "year")
        .agg(F.avg("actual_worth").alias("average_sales_price"))
    )
    factor = price / lag_by_period(
        "average_sales_price", ["area_name_en"], F.col("year"), 1
    )
    # Round to eight decimals so floating-point summation order does not break ties between areas.
    growth = materialize(
        yearly.withColumn("growth_factor", factor).withColumn(
            "lag", -F.round("growth_factor", 8)
        )
    )
    ranked = growth.join(
        rank_distinct_values(growth, ["year"], "lag"), ["year", "lag"], "left"
    )
    rank = (F.col("rows_below") + 1).alias("growth_rank")
    return ranked.select("area_name_en", "year", price, "growth_factor", rank)


def rolling_area_price(sales: DataFrame, months: int = 12) -> DataFrame:
    """Compute each area's rolling average price per square foot as a gap-free monthly series."""
    monthly = (
        with_unit_price(sales)
        .groupBy("area_name_en", F.trunc("sale_date", "month").alias("sold_in"))
        .agg(F.count("*").alias("sales"), F.sum("worth_per_sqft").alias("prices"))
    )
    is_sale_month = F.col("month_start") == F.col("sold_in")
    month_sales = F.when(is_sale_month, F.col("sales")).otherwise(0)
    window = (
        Window.partitionBy("area_name_en")
        .orderBy("month_start")
        .rowsBetween(1 - months, 0)
    )
    trailing_sales = F.sum(month_sales).over(window)
    trailing_price_sum = F.sum(F.when(is_sale_month, F.col("prices"))).over(window)
    return forward_fill(
        monthly, ["area_name_en"], "sold_in", "month_start", "month"
    ).select(
        "area_name_en",
        "month_start",
        month_sales.alias("month_sales"),
        trailing_sales.alias("trailing_sales"),
        F.try_divide(trailing_price_sum, trailing_sales).alias(
            "trailing_worth_per_sqft"
        ),
    )


def with_previous_sale(sales: DataFrame, extra_cols: Sequence[str] = ()) -> DataFrame:
    """Add a ``previous`` sale struct to each priced sale, dropping each property's first sale.

    Sales are deduplicated to the last one per property and day, so window partition size is
    bounded by the number of dates.
    """
    cols = ["row_id", "sale_date", "actual_worth", *extra_cols]
    valid_sales = sales.filter(
        F.col("property_id").isNotNull() & is_positive_finite("actual_worth")
    )
    daily = last_per_key(
        valid_sales.select("property_id", *cols),
        ["property_id", "sale_date"],
        ["row_id"],
    )
    previous = F.lag(F.struct(*cols)).over(
        Window.partitionBy("property_id").orderBy("sale_date")
    )
    return daily.withColumn("previous", previous).filter(F.col("previous").isNotNull())


def build_repeat_sale_pairs(sales: DataFrame) -> DataFrame:
    """Compute the holding period and price ratio for each sale pair from ``with_previous_sale``.

    Ratios for holding periods under a year are not annualized, as that would amplify noise.
    """
    days_held = F.datediff("sale_date", "previous.sale_date")
    ratio = F.col("actual_worth") / F.col("previous.actual_worth")
    return with_previous_sale(sales).select(
        "row_id",
        F.col("previous.row_id").alias("previous_row_id"),
        "property_id",
        F.col("previous.sale_date").alias("previous_date"),
        "sale_date",
        days_held.alias("days_held"),
        ratio.alias("price_ratio"),
        F.when(days_held >= 365, F.pow(ratio, DAYS_PER_YEAR / days_held)).alias(
            "annual_factor"
        ),
    )


def compute_mix_adjusted_index(sales: DataFrame) -> DataFrame:
    """Compute a chain-linked quarterly price index (base 100) that controls for the sales mix.

    Each link is the geometric mean of the change in median price per square foot over the strata
    (area and subtype) with sales in both quarters, weighted by their all-time sale counts.
    """
    stratum_keys = ["area_name_en", "property_sub_type_en"]
    priced = with_unit_price(sales).withColumn(
        "quarter_start", F.trunc("sale_date", "quarter")
    )
    medians = exact_median(
        priced,
        [*stratum_keys, "quarter_start"],
        "worth_per_sqft",
        "price",
        count_as="sales",
    )
    stratum_window = Window.partitionBy(*stratum_keys)
    history_window = stratum_window.orderBy("quarter_start")
    log_changes = medians.select(
        "quarter_start",
        F.lag("quarter_start").over(history_window).alias("since"),
        F.sum("sales").over(stratum_window).alias("weight"),
        (F.log("price") - F.log(F.lag("price").over(history_window))).alias("change"),
    )
    links = log_changes.groupBy("quarter_start", "since").agg(
        F.count("*").alias("strata"),
        (F.sum(F.col("weight") * F.col("change")) / F.sum("weight")).alias("change"),
    )
    # Only the link with the latest ``since`` can start at the previous quarter in the series.
    quarters = links.groupBy("quarter_start").agg(
        F.max(F.struct("since", "strata", "change")).alias("link")
    )
    # Only one row per quarter remains, so an unpartitioned window is safe.
    quarter_window = Window.orderBy("quarter_start")
    is_consecutive = F.col("link.since") == F.lag("quarter_start").over(quarter_window)
    chained = quarters.select(
        "quarter_start",
        F.when(is_consecutive, F.col("link.strata"))
        .otherwise(0)
        .alias("shared_strata"),
        F.when(is_consecutive, F.exp("link.change"))
        .otherwise(1.0)
        .alias("link_factor"),
    )
    return chained.withColumn(
        "price_index", 100 * F.product("link_factor").over(quarter_window)
    )


# Job entry points that read their input tables from a data directory.


def run_area_price_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute year-over-year growth in each area's average price, ranked within each year."""
    valuations = spark.read.parquet(f"{data_dir}/valuations.parquet")
    return compute_area_price_growth(prepare_dated_sales(valuations))


def run_rolling_area_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the trailing twelve-month average price per square foot by area and month."""
    valuations = spark.read.parquet(f"{data_dir}/valuations.parquet")
    return rolling_area_price(prepare_dated_sales(valuations))


def run_repeat_sale_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the holding period and price ratio between consecutive valuations of a property."""
    valuations = spark.read.parquet(f"{data_dir}/valuations.parquet")
    return build_repeat_sale_pairs(prepare_dated_sales(valuations))


def run_mix_adjusted_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a quarterly price index that holds the mix of areas and subtypes constant."""
    valuations = spark.read.parquet(f"{data_dir}/valuations.parquet")
    return compute_mix_adjusted_index(prepare_dated_sales(valuations))
