"""Residential return metrics: rental yields, price-to-rent ratios and foreign-currency returns."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parcelworks.currencies import AED_PER_USD
from parcelworks.functions import is_positive_finite, month_index, parse_date, tidy
from parcelworks.fx.exchange_rates import (
    REPORT_DATE,
    build_usd_rates,
    unpivot_valid_rates,
)
from parcelworks.operators.frames import pivot_series, forward_fill, lag_by_period
from parcelworks.operators.ordering import exact_median
from parcelworks.rentals.cleaning import (
    DEFAULT_RULES,
    RentalRules,
    prepare_market_listings,
)
from parcelworks.sales.cleaning import prepare_dated_sales, with_unit_price
from parcelworks.sources.rent_index import validate_index_lines

SUBTYPE_SEGMENTS = {"Flat": "apartments", "Villa": "villas"}
TYPE_SEGMENTS = {"Apartment": "apartments", "Villa": "villas"}


# Rent and price comparisons for the two segments common to the registry, portal and rent index.


def map_to_segment(property_type: Column, segment_mapping: dict[str, str]) -> Column:
    """Map a property subtype or listing type to its segment, or null if it is unmapped."""
    lookup = F.map_from_arrays(
        F.lit(list(segment_mapping)), F.lit(list(segment_mapping.values()))
    )
    return F.try_element_at(lookup, property_type).alias("segment")


def segment_sales(sales: DataFrame) -> DataFrame:
    """Filter to flats and villas with a positive, finite price and add a ``segment`` column."""
    subtype = F.col("property_sub_type_en")
    residential = sales.filter(
        subtype.isin(*SUBTYPE_SEGMENTS) & is_positive_finite("actual_worth")
    )
    return residential.select("*", map_to_segment(subtype, SUBTYPE_SEGMENTS))


def gross_rental_yield(
    sales: DataFrame, listings: DataFrame, rules: RentalRules = DEFAULT_RULES
) -> DataFrame:
    """Divide median rent by median price per square foot, by area, segment and year.

    Expects raw ``listings``: each cleaned listing takes the year of its first posting. Both medians
    are computed in one ranking over the union, avoiding a row-level join of sales and listings.
    """
    group_keys = ["area_name", "segment", "year"]
    sale_prices = segment_sales(with_unit_price(sales)).select(
        "area_name_en", "segment", "year", F.lit(True), "worth_per_sqft"
    )
    listings_with_year = listings.withColumn("year", F.year(parse_date("posted_date")))
    listing_rents = (
        prepare_market_listings(listings_with_year, rules, carry=["year"])
        .filter(
            F.col("type").isin(*TYPE_SEGMENTS) & is_positive_finite("rent_per_sqft")
        )
        .withColumn("segment", map_to_segment(F.col("type"), TYPE_SEGMENTS))
        .select("location", "segment", "year", F.lit(False), "rent_per_sqft")
    )
    combined = sale_prices.union(listing_rents).toDF(*group_keys, "is_sale", "per_sqft")
    medians = exact_median(
        combined, [*group_keys, "is_sale"], "per_sqft", "median", count_as="rows"
    )
    is_sale = F.col("is_sale")
    pivoted = medians.groupBy(*group_keys).agg(
        F.max(F.when(is_sale, F.col("rows"))).alias("sales"),
        F.max(F.when(~is_sale, F.col("rows"))).alias("listings"),
        F.max(F.when(is_sale, F.col("median"))).alias("median_worth_per_sqft"),
        F.max(F.when(~is_sale, F.col("median"))).alias("median_rent_per_sqft"),
    )
    return pivoted.dropna(subset=["sales", "listings"]).withColumn(
        "gross_yield", F.try_divide("median_rent_per_sqft", "median_worth_per_sqft")
    )


def aggregate_monthly_segment_prices(sales: DataFrame) -> DataFrame:
    """Compute the sale count and average price per segment and month."""
    return (
        segment_sales(sales)
        .groupBy("segment", F.trunc("sale_date", "month").alias("month_start"))
        .agg(
            F.count("*").alias("sales"),
            F.avg("actual_worth").alias("average_sales_price"),
        )
    )


def price_to_rent_by_month(
    sales: DataFrame, rent_index: DataFrame, aed_per_usd: float = AED_PER_USD
) -> DataFrame:
    """Compute the ratio of average sale price to annual index rent per segment and month."""
    prices = aggregate_monthly_segment_prices(sales)
    rents = rent_index.filter(F.col("annual_rent_aed") > 0).select(
        "segment",
        "month_start",
        (F.col("annual_rent_aed") / aed_per_usd).alias("annual_rent"),
    )
    return prices.join(rents, ["segment", "month_start"], "left").withColumn(
        "price_to_rent", F.col("average_sales_price") / F.col("annual_rent")
    )


def rebase_rents(
    listings: DataFrame, rent_index: DataFrame, rules: RentalRules = DEFAULT_RULES
) -> DataFrame:
    """Rebase the city's raw rents from the index level at their posting date to the latest level.

    The index is forward-filled to one row per month for each of the two segments, then broadcast.
    """
    level = F.col("monthly_rent_aed")
    levels = rent_index.filter(
        (level > 0) & F.col("segment").isin(*TYPE_SEGMENTS.values())
    ).select(
        "segment",
        F.col("month_start").alias("index_month"),
        level,
        F.max_by(level, "month_start")
        .over(Window.partitionBy("segment"))
        .alias("latest"),
    )
    last_month = F.lit(levels.agg(F.max("index_month")).first()[0]).cast("date")
    filled_index = forward_fill(
        levels, ["segment"], "index_month", "month", "month", until=last_month
    )
    posted_date = parse_date("posted_date")
    postings = (
        listings.filter(
            rules.keeps_city() & is_positive_finite("rent") & posted_date.isNotNull()
        )
        .select(
            "row_id",
            map_to_segment(tidy("type"), TYPE_SEGMENTS),
            F.least(F.trunc(posted_date, "month"), last_month).alias("month"),
            (F.col("rent") / rules.aed_per_usd).alias("rent_usd"),
        )
        .filter(F.col("segment").isNotNull())
    )
    rebased_rent = (F.col("rent_usd") * F.col("latest") / level).alias(
        "rebased_rent_usd"
    )
    joined = postings.join(F.broadcast(filled_index), ["segment", "month"], "left")
    return joined.select("row_id", "segment", "index_month", "rent_usd", rebased_rent)


# Prices and returns in foreign buyers' currencies.
#
# ``sales`` is the output of ``sales.cleaning.prepare_dated_sales`` and ``rates`` is the output of
# ``fx.exchange_rates.build_usd_rates``. The rates have at most one row per day regardless of the
# archive size, so they are broadcast to avoid shuffling the sales for the join.


def convert_sales_to_buyer_currencies(sales: DataFrame, rates: DataFrame) -> DataFrame:
    """Convert each sale to every currency at the latest valid rate on or before the sale date."""
    codes = [name.removeprefix("usd_") for name in rates.drop("obs_date").columns]
    last_rate_date = F.lit(rates.agg(F.max("obs_date")).first()[0]).cast("date")
    filled_rates = forward_fill(
        unpivot_valid_rates(rates),
        ["currency"],
        "obs_date",
        "day",
        "day",
        until=last_rate_date,
    )
    daily_rates = pivot_series(
        filled_rates, "day", "currency", "rate", {c.upper(): c for c in codes}
    )
    return (
        sales.withColumn("day", F.least("sale_date", last_rate_date))
        .join(F.broadcast(daily_rates), "day", "left")
        .select(
            "row_id",
            "sale_date",
            *(
                (F.col("actual_worth") * F.col(code)).alias(f"worth_{code}")
                for code in codes
            ),
        )
    )


def _year_over_year_changes(
    monthly: DataFrame, key_col: str, value_col: str
) -> DataFrame:
    prior_year_value = lag_by_period(
        value_col, [key_col], month_index("month_start"), 12
    )
    log_change = F.log(F.try_divide(value_col, prior_year_value)).alias(value_col)
    return monthly.select(key_col, "month_start", log_change).filter(
        F.col(value_col).isNotNull()
    )


def compute_area_currency_correlation(
    sales: DataFrame, rates: DataFrame, min_months: int = 12
) -> DataFrame:
    """Correlate year-over-year log changes in each area's price and each floating exchange rate."""

    def stddev_or_null(col_name: str) -> Column:
        return F.when(F.min(col_name) < F.max(col_name), F.stddev_pop(col_name))

    prices = (
        with_unit_price(sales)
        .groupBy("area_name_en", F.trunc("sale_date", "month").alias("month_start"))
        .agg(F.avg("worth_per_sqft").alias("price"))
    )
    floating_rates = (
        unpivot_valid_rates(rates.drop("usd_aed"))
        .filter(F.dayofmonth("obs_date") == 1)
        .withColumnRenamed("obs_date", "month_start")
    )
    correlation = F.try_divide(
        F.covar_pop("price", "rate"), stddev_or_null("price") * stddev_or_null("rate")
    )
    return (
        _year_over_year_changes(prices, "area_name_en", "price")
        .join(
            F.broadcast(_year_over_year_changes(floating_rates, "currency", "rate")),
            "month_start",
        )
        .groupBy("area_name_en", "currency")
        .agg(F.count("*").alias("months"), correlation.alias("correlation"))
        .filter(F.col("months") >= min_months)
    )


def foreign_buyer_total_return(
    sales: DataFrame,
    rent_index: DataFrame,
    rates: DataFrame,
    aed_per_usd: float = AED_PER_USD,
) -> DataFrame:
    """Combine price change, index rent and FX change into an annual total return per segment."""
    year = F.col("year")
    prices = (
        segment_sales(sales)
        .groupBy("segment", year)
        .agg(F.avg("actual_worth").alias("price"))
        .withColumn("paid", lag_by_period("price", ["segment"], year, 1))
    )
    rents = (
        rent_index.filter(F.col("annual_rent_aed") > 0)
        .groupBy("segment", F.year("month_start").alias("year"))
        .agg((F.avg("annual_rent_aed") / aed_per_usd).alias("rent"))
    )
    fx_factors = (
        unpivot_valid_rates(rates)
        .groupBy("currency", F.year("obs_date").alias("year"))
        .agg(F.avg("rate").alias("rate"))
        .withColumn(
            "fx_factor", F.col("rate") / lag_by_period("rate", ["currency"], year, 1)
        )
    )
    price_factor = F.col("price") / F.col("paid")
    income_yield = F.col("rent") / F.col("paid")
    return (
        prices.filter(F.col("paid").isNotNull())
        .join(rents, ["segment", "year"])
        .join(fx_factors.filter(F.col("fx_factor").isNotNull()), "year")
        .select(
            "segment",
            year,
            "currency",
            price_factor.alias("price_factor"),
            income_yield.alias("income_yield"),
            "fx_factor",
            ((price_factor + income_yield) * F.col("fx_factor")).alias("total_factor"),
        )
    )


# Job entry points that read their input tables from a data directory.


def run_sales_in_buyer_currencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert every sale to nine currencies using the exchange rates as of the sale date."""
    valuations = spark.read.parquet(f"{data_dir}/valuations.parquet")
    observations = spark.read.parquet(f"{data_dir}/fx_observations.parquet")
    rates = build_usd_rates(observations, as_of=REPORT_DATE)
    return convert_sales_to_buyer_currencies(prepare_dated_sales(valuations), rates)


def run_area_price_fx_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation between price and exchange rate changes per area and currency."""
    valuations = spark.read.parquet(f"{data_dir}/valuations.parquet")
    observations = spark.read.parquet(f"{data_dir}/fx_observations.parquet")
    rates = build_usd_rates(observations, as_of=REPORT_DATE)
    return compute_area_currency_correlation(prepare_dated_sales(valuations), rates)


def run_foreign_buyer_total_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the annual return on flats and villas in each buyer currency, including rent."""
    valuations = spark.read.parquet(f"{data_dir}/valuations.parquet")
    index_lines = spark.read.parquet(f"{data_dir}/rent_index.parquet")
    observations = spark.read.parquet(f"{data_dir}/fx_observations.parquet")
    rent_index, _ = validate_index_lines(index_lines)
    rates = build_usd_rates(observations, as_of=REPORT_DATE)
    return foreign_buyer_total_return(
        prepare_dated_sales(valuations), rent_index, rates
    )


def run_gross_rental_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the gross rental yield by area, segment and year."""
    valuations = spark.read.parquet(f"{data_dir}/valuations.parquet")
    listings = spark.read.parquet(f"{data_dir}/rental_listings.parquet")
    return gross_rental_yield(prepare_dated_sales(valuations), listings)


def run_price_to_rent_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly price-to-rent ratio for flats and villas, in years of rent."""
    valuations = spark.read.parquet(f"{data_dir}/valuations.parquet")
    index_lines = spark.read.parquet(f"{data_dir}/rent_index.parquet")
    rent_index, _ = validate_index_lines(index_lines)
    return price_to_rent_by_month(prepare_dated_sales(valuations), rent_index)


def run_rents_rebased_to_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebase listing rents from their posting dates to the latest rent index level."""
    listings = spark.read.parquet(f"{data_dir}/rental_listings.parquet")
    index_lines = spark.read.parquet(f"{data_dir}/rent_index.parquet")
    rent_index, _ = validate_index_lines(index_lines)
    return rebase_rents(listings, rent_index)
