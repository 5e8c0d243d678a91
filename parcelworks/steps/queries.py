"""Individual cleaning and storage steps, each run on a raw table in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelworks.currencies import AED_PEG, AED_PER_USD, SERIES_CURRENCIES
from parcelworks.functions import (
    format_padded_date,
    format_short_date,
    month_name,
    parse_date,
    per_unit,
    ratio,
    replace_value,
    strip,
    title_case,
    to_text,
)
from parcelworks.fx.exchange_rates import (
    HISTORY_START,
    REPORT_DATE,
    get_latest_observations,
    normalize_usd_quotes,
)
from parcelworks.operators.frames import (
    pivot_series,
    bottom_k,
    convert_currency,
    detect_date_format,
    deduplicate_rows,
    first_per_key,
    move_column,
    null_counts,
    null_nans,
    rename_columns,
    create_small_dataframe,
    through_month_of,
    value_counts,
)
from parcelworks.operators.ordering import number_rows
from parcelworks.rentals.cleaning import POSTING_COLUMNS, RentalRules
from parcelworks.sales.cleaning import REQUIRED_COLUMNS, SalesRules
from parcelworks.sources import filesystem
from parcelworks.sources.outputs import read_csv, replace_table, write_csv
from parcelworks.sources.saved_tables import SavedTables
from parcelworks.sources.tables import SCHEMAS, VALUATION_RECORD_SCHEMA
from parcelworks.workspace import new_scratch_path

# Row- and table-level transformations.


def run_valuations_not_land(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter out land valuations, keeping rows with a null property type."""
    valuations = spark.read.parquet(f"{data_dir}/valuations.parquet")
    return valuations.filter(SalesRules().keeps_type())


def run_valuations_of_kept_subtypes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valuations whose raw subtype exactly matches a residential or office subtype."""
    valuations = spark.read.parquet(f"{data_dir}/valuations.parquet")
    return valuations.filter(SalesRules().keeps_subtype())


def run_listings_in_usd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each listing's rent and rent per square foot to USD."""
    listings = spark.read.parquet(f"{data_dir}/rental_listings.parquet")
    listings = null_nans(listings)
    return convert_currency(listings, ["rent", "rent_per_sqft"], AED_PER_USD)


def run_listings_from_floor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return listings from all cities that meet the minimum rent, in USD."""
    return run_listings_in_usd(spark, data_dir).filter(RentalRules().reaches_floor())


def run_listings_not_elsewhere(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter listings to the target city, keeping rows with a null city."""
    listings = spark.read.parquet(f"{data_dir}/rental_listings.parquet")
    return listings.filter(RentalRules().keeps_city())


def run_observations_in_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return FX observations from ``HISTORY_START`` through the report month."""
    observations = spark.read.parquet(f"{data_dir}/fx_observations.parquet")
    in_range = through_month_of("obs_date", HISTORY_START, REPORT_DATE)
    return observations.filter(in_range)


def run_valuations_with_required_values(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Drop valuations with a missing date, amount, property type or area name."""
    valuations = spark.read.parquet(f"{data_dir}/valuations.parquet")
    return valuations.dropna(subset=list(REQUIRED_COLUMNS))


def run_listings_without_posting_columns(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Drop the columns that vary between repostings of the same listing."""
    listings = spark.read.parquet(f"{data_dir}/rental_listings.parquet")
    return listings.drop(*POSTING_COLUMNS)


def run_observations_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the date, series and value of each FX observation, in that column order."""
    observations = spark.read.parquet(f"{data_dir}/fx_observations.parquet")
    return observations.select("obs_date", "series_id", "value")


def run_valuations_with_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the year of each valuation's ISO date as the second column."""
    valuations = spark.read.parquet(f"{data_dir}/valuations.parquet")
    year = F.year(parse_date("instance_date"))
    return move_column(valuations.withColumn("year", year), "year", 1)


def run_series_side_by_side(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the latest quotes for all dates into one column per configured series."""
    observations = spark.read.parquet(f"{data_dir}/fx_observations.parquet")
    series_columns = {code: code.lower() for code in SERIES_CURRENCIES}
    return pivot_series(
        get_latest_observations(observations),
        "obs_date",
        "series_id",
        "value",
        series_columns,
    )


def run_series_by_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename each pivoted quote column after its currency."""
    column_mapping = {
        code: f"{currency.lower()}_quote"
        for code, currency in SERIES_CURRENCIES.items()
    }
    return rename_columns(run_series_side_by_side(spark, data_dir), column_mapping)


def run_series_with_peg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the pegged AED rate to the pivoted quotes."""
    return run_series_by_currency(spark, data_dir).withColumn(
        "aed_quote", F.lit(AED_PEG)
    )


def run_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valuations by raw status, most frequent first."""
    valuations = spark.read.parquet(f"{data_dir}/valuations.parquet")
    return value_counts(valuations, "row_status_code")


def run_listing_per_rent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first listing and the listing count for each distinct rent."""
    listings = spark.read.parquet(f"{data_dir}/rental_listings.parquet")
    listings = null_nans(listings)
    return first_per_key(listings, ["rent"], ["row_id"], count_as="count")


def run_distinct_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate postings on all columns except ``row_id``, keeping the first occurrence."""
    listings = spark.read.parquet(f"{data_dir}/rental_listings.parquet")
    return deduplicate_rows(null_nans(listings), ["row_id"])


def run_valuation_null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values in each column of the raw valuations."""
    valuations = spark.read.parquet(f"{data_dir}/valuations.parquet")
    return null_counts(valuations)


def run_valuation_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the exported valuations."""
    valuations = spark.read.parquet(f"{data_dir}/valuations.parquet")
    return valuations.agg(F.count("*").alias("row_count"))


def run_numbered_valuations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a 1-based row number to the valuations in export order."""
    valuations = spark.read.parquet(f"{data_dir}/valuations.parquet")
    return number_rows(valuations, ["row_id"])


def run_listings_by_rent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort listings by USD rent in ascending order, nulls first."""
    return run_listings_in_usd(spark, data_dir).orderBy("rent", "row_id")


def run_cheapest_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 30 rows of ``listings_by_rent`` without a full sort."""
    return bottom_k(run_listings_in_usd(spark, data_dir), ["rent", "row_id"], 30)


# Column-level transformations that return the raw value alongside the result.


def run_statuses_as_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each valuation's status to a string, using ``nan`` for missing values."""
    valuations = spark.read.parquet(f"{data_dir}/valuations.parquet")
    status = to_text("row_status_code").alias("status_text")
    return valuations.select("row_id", "row_status_code", status)


def run_stripped_area_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip leading and trailing whitespace from each valuation's area name."""
    valuations = spark.read.parquet(f"{data_dir}/valuations.parquet")
    stripped = strip("area_name_en").alias("stripped")
    return valuations.select("row_id", "area_name_en", stripped)


def run_title_cased_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each listing's full address to title case."""
    listings = spark.read.parquet(f"{data_dir}/rental_listings.parquet")
    title_cased = title_case("address").alias("titled")
    return listings.select("row_id", "address", title_cased)


def run_valuation_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse valuation dates using the format detected from the export's first date."""
    valuations = spark.read.parquet(f"{data_dir}/valuations.parquet")
    date_format = detect_date_format(valuations, "instance_date", ["row_id"])
    parsed_date = parse_date("instance_date", date_format).alias("parsed_date")
    return valuations.select("row_id", "instance_date", parsed_date)


def run_padded_valuation_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add each valuation's date in the zero-padded format used by the cleaned sales data."""
    return run_valuation_dates(spark, data_dir).withColumn(
        "padded", format_padded_date("parsed_date")
    )


def run_valuation_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the calendar year from each valuation's date."""
    return run_valuation_dates(spark, data_dir).withColumn(
        "year", F.year("parsed_date")
    )


def run_short_observation_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each FX observation's date in the short format used by the exchange rate table."""
    observations = spark.read.parquet(f"{data_dir}/fx_observations.parquet")
    short_date = format_short_date("obs_date").alias("short")
    return observations.select("series_id", "obs_date", short_date)


def run_observation_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the month name from each FX observation's date."""
    observations = spark.read.parquet(f"{data_dir}/fx_observations.parquet")
    month = month_name("obs_date").alias("month")
    return observations.select("series_id", "obs_date", month)


def run_worth_per_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each valuation's AED per square foot; a zero area yields infinity."""
    valuations = spark.read.parquet(f"{data_dir}/valuations.parquet")
    worth_per_sqft = ratio("actual_worth", "actual_area").alias("worth_per_sqft")
    return valuations.select("row_id", "actual_worth", "actual_area", worth_per_sqft)


def run_bedrooms_counted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listing's bedroom count, treating a studio as one bedroom."""
    listings = spark.read.parquet(f"{data_dir}/rental_listings.parquet")
    bedroom_count = replace_value("beds", 0, 1).alias("beds_counted")
    return listings.select("row_id", "beds", bedroom_count)


def run_rent_per_room(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each listing's AED rent per bedroom and per bathroom."""
    listings = spark.read.parquet(f"{data_dir}/rental_listings.parquet")
    return null_nans(listings).select(
        "row_id",
        "rent",
        per_unit("rent", "beds").alias("rent_per_bed"),
        per_unit("rent", "baths").alias("rent_per_bath"),
    )


def run_quotes_per_dollar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize all downloaded quotes of the configured series to currency units per USD."""
    observations = spark.read.parquet(f"{data_dir}/fx_observations.parquet")
    observations = null_nans(observations)
    quotes = observations.filter(F.col("series_id").isin(*SERIES_CURRENCIES))
    return normalize_usd_quotes(quotes.withColumn("quote", F.col("value")))


def run_whole_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round each listing's rent per square foot to whole AED, with ties away from zero."""
    listings = spark.read.parquet(f"{data_dir}/rental_listings.parquet")
    rounded = F.round("rent_per_sqft", 0).alias("rounded")
    listings = null_nans(listings)
    return listings.select("row_id", "rent_per_sqft", rounded)


# Storage steps that write a table and read it back.


def run_labelled_valuations_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the raw valuations through CSV with an unnamed leading index column."""
    valuations = spark.read.parquet(f"{data_dir}/valuations.parquet")
    path = new_scratch_path(spark, "valuations-csv")
    indexed_valuations = number_rows(valuations, ["row_id"])
    write_csv(indexed_valuations.drop("row_id"), path, label="row_label")
    reloaded = read_csv(spark, path, f"_c0 bigint, {VALUATION_RECORD_SCHEMA}")
    return reloaded.withColumnRenamed("_c0", "row_label")


def run_listings_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the raw listings through CSV without an index column."""
    listings = spark.read.parquet(f"{data_dir}/rental_listings.parquet")
    path = new_scratch_path(spark, "listings-csv")
    write_csv(listings, path)
    return read_csv(spark, path, SCHEMAS["rental_listings"])


def run_listings_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the ``raw_listings`` table with the portal export and return it."""
    listings = spark.read.parquet(f"{data_dir}/rental_listings.parquet")
    return replace_table(listings, "raw_listings", new_scratch_path(spark, "rentals"))


def run_dropped_listings_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage and drop ``raw_listings``; report rows staged, table existence and remaining files."""
    listings = spark.read.parquet(f"{data_dir}/rental_listings.parquet")
    tables = SavedTables(spark, new_scratch_path(spark, "rentals"))
    row_count = tables.replace("raw_listings", listings).count()
    tables.drop("raw_listings")
    *_, files_left = filesystem.get_folder_fingerprint(spark, tables.folder)
    result_row = row_count, spark.catalog.tableExists("raw_listings"), files_left
    return create_small_dataframe(
        spark, "row_count long, table_exists boolean, files_left long", [result_row]
    )


def run_listings_by_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count postings by raw city and type using SQL on a catalog table."""
    run_listings_table(spark, data_dir)
    return spark.sql(
        "SELECT city, type, count(*) AS listings FROM raw_listings GROUP BY ALL"
    )


def run_other_cities_by_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the listings excluded from staging, using SQL with the city as a bind parameter."""
    run_listings_table(spark, data_dir)
    return spark.sql(
        "SELECT row_id, city FROM raw_listings WHERE city NOT IN (?)", args=["Dubai"]
    )
