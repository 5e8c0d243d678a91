"""Clean the portal's raw postings and filter them to the city's mid-range and luxury listings.

Step order matters. Deduplication runs after the posting columns are dropped, so reposts count as
duplicates, but before text is normalised, so rows that differ only in case are both kept.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelworks.currencies import AED_PER_USD
from parcelworks.functions import (
    as_column,
    positive_finite_or_null,
    is_valid_coordinate,
    columns_except,
    parse_date,
    per_unit,
    tidy,
)
from parcelworks.operators.frames import (
    is_in_or_null,
    convert_currency,
    deduplicate_rows,
    map_columns,
    null_counts,
    null_nans,
)
from parcelworks.operators.ordering import number_rows
from parcelworks.sources.outputs import replace_table
from parcelworks.workspace import materialize, new_scratch_path

RENTALS_TABLE = "rental_data"

# Posting metadata columns (not property attributes), and the text columns to normalise.
POSTING_COLUMNS = ("posted_date", "age_of_listing_in_days")
TEXT_COLUMNS = (
    "type",
    "furnishing",
    "purpose",
    "location",
    "city",
    "frequency",
    "rent_category",
)


@dataclass(frozen=True)
class RentalRules:
    """Listing filter settings. ``min_rent`` is in USD per year; ``order_by`` identifies a row."""

    cities: tuple[str, ...] = ("Dubai",)
    min_rent: float = 25_000
    aed_per_usd: float = AED_PER_USD
    order_by: tuple[str, ...] = ("row_id",)

    def keeps_city(self) -> Column:
        """Return a predicate matching rows whose raw city is in ``cities`` or is null."""
        return is_in_or_null("city", self.cities)

    def reaches_floor(self) -> Column:
        """Return a predicate matching mid-range and luxury rents: at least ``min_rent`` USD."""
        return F.col("rent") >= self.min_rent


DEFAULT_RULES = RentalRules()


def has_coordinates() -> Column:
    """Return a predicate matching rows with non-null latitude and longitude."""
    return F.col("latitude").isNotNull() & F.col("longitude").isNotNull()


def convert_listings_to_usd(
    listings: DataFrame, rules: RentalRules = DEFAULT_RULES
) -> DataFrame:
    """Drop the posting columns, if present, and convert rents to USD."""
    properties_df = null_nans(listings.drop(*POSTING_COLUMNS))
    return convert_currency(properties_df, ["rent", "rent_per_sqft"], rules.aed_per_usd)


def city_rentals(listings: DataFrame, rules: RentalRules = DEFAULT_RULES) -> DataFrame:
    """Filter listings by city and convert to USD, retaining duplicates, low rents and raw text."""
    return convert_listings_to_usd(listings.filter(rules.keeps_city()), rules)


def rentals_above_floor(
    rentals: DataFrame, rules: RentalRules = DEFAULT_RULES
) -> DataFrame:
    """Return the ``city_rentals`` that meet the minimum rent, sorted by ascending rent."""
    return rentals.filter(rules.reaches_floor()).orderBy("rent", *rules.order_by)


def distinct_rentals(
    rentals: DataFrame, rules: RentalRules = DEFAULT_RULES, *, carry: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate the ``city_rentals`` that meet the minimum rent, keeping the first occurrence.

    Columns in ``carry`` are excluded from the comparison.
    """
    return deduplicate_rows(
        rentals.filter(rules.reaches_floor()), rules.order_by, ignore=carry
    )


def standardise_rentals(deduplicated_df: DataFrame) -> DataFrame:
    """Drop ``distinct_rentals`` without coordinates, normalise text and add per-room rents."""
    normalised_df = map_columns(
        deduplicated_df.filter(has_coordinates()), TEXT_COLUMNS, tidy
    )
    return normalised_df.withColumns(
        {
            "rent_per_bed": per_unit("rent", "beds"),
            "rent_per_bath": per_unit("rent", "baths"),
        }
    )


def prepare_market_listings(
    listings: DataFrame,
    rules: RentalRules = DEFAULT_RULES,
    *,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Clean listings for analysis in a single shuffle, without numbering or sorting them."""
    return standardise_rentals(
        distinct_rentals(city_rentals(listings, rules), rules, carry=carry)
    )


def number_by_rent(rentals: DataFrame, rules: RentalRules = DEFAULT_RULES) -> DataFrame:
    """Number and sort listings by rent. Materialise the input first, as it is read three times."""
    return number_rows(rentals, ["rent", *rules.order_by])


def clean_rentals(rentals: DataFrame, rules: RentalRules = DEFAULT_RULES) -> DataFrame:
    """Clean ``city_rentals`` for publishing, sorted by a leading ``row_label`` column."""
    return number_by_rent(
        materialize(standardise_rentals(distinct_rentals(rentals, rules))), rules
    )


# Data quality checks and cleaning metrics for raw listings.


def compute_cleaning_funnel(
    listings: DataFrame, rules: RentalRules = DEFAULT_RULES
) -> DataFrame:
    """Count the rows retained and removed by each cleaning step in a single pass."""
    usd_listings_df = convert_listings_to_usd(listings, rules)
    is_eligible = rules.keeps_city() & rules.reaches_floor()
    dedup_key = F.struct(
        *map(as_column, columns_except(usd_listings_df, rules.order_by))
    )
    # Ineligible rows get a null dedup key, so partial aggregation combines them before the shuffle.
    group_counts_df = usd_listings_df.groupBy(
        rules.keeps_city().alias("in_city"),
        F.when(is_eligible, dedup_key).alias("home"),
        (is_eligible & has_coordinates()).alias("located"),
    ).count()
    row_count = F.col("count")
    stage_counts = {
        "raw": F.sum(row_count),
        "city": F.sum(F.when(F.col("in_city"), row_count)),
        "floor": F.sum(F.when(F.col("home").isNotNull(), row_count)),
        "distinct": F.count("home"),
        "located": F.count_if("located"),
    }
    totals_df = group_counts_df.agg(
        F.array(*(F.coalesce(n, F.lit(0)) for n in stage_counts.values())).alias("all")
    )
    stage_index = F.col("index")
    remaining_count = F.col("rows_left")
    return totals_df.select(
        "all", F.posexplode("all").alias("index", "rows_left")
    ).select(
        (stage_index + 1).alias("stage_no"),
        F.get(F.lit(list(stage_counts)), stage_index).alias("stage"),
        remaining_count,
        (
            F.coalesce(F.get("all", stage_index - 1), remaining_count) - remaining_count
        ).alias("rows_removed"),
    )


def find_rule_violations(listings: DataFrame) -> DataFrame:
    """Return one row per listing and violated validation rule."""
    rent = F.col("rent")
    area_sqft = F.col("area_in_sqft")
    expected_rent_per_sqft = positive_finite_or_null(rent) / positive_finite_or_null(
        area_sqft
    )
    violation_conditions = {
        "no_rent": rent.isNull() | (rent <= 0),
        "no_size": area_sqft.isNull() | (area_sqft <= 0),
        "rate_mismatch": F.abs(F.col("rent_per_sqft") - expected_rent_per_sqft) > 0.01,
        "no_position": ~has_coordinates(),
        "bad_position": has_coordinates() & ~is_valid_coordinate(),
        "bad_date": parse_date("posted_date").isNull(),
        "negative_age": F.col("age_of_listing_in_days") < 0,
    }
    violations = F.array(
        *(
            F.when(condition, rule_name)
            for rule_name, condition in violation_conditions.items()
        )
    )
    results_df = null_nans(listings).select(
        "row_id", F.explode(violations).alias("rule")
    )
    return results_df.filter(F.col("rule").isNotNull())


# Job entry points that read their input tables from a data directory.


def run_city_rentals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the ``rental_data`` table with the city's listings in USD."""
    listings = spark.read.parquet(f"{data_dir}/rental_listings.parquet")
    rentals = city_rentals(listings)
    return replace_table(rentals, RENTALS_TABLE, new_scratch_path(spark, "rentals"))


def run_rentals_above_floor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the city's mid-range and luxury listings, sorted by ascending rent."""
    listings = spark.read.parquet(f"{data_dir}/rental_listings.parquet")
    return rentals_above_floor(city_rentals(listings))


def run_rental_null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls per column in the deduplicated listings that meet the minimum rent."""
    listings = spark.read.parquet(f"{data_dir}/rental_listings.parquet")
    return null_counts(distinct_rentals(city_rentals(listings)).drop("row_id"))


def run_clean_rentals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated, normalised listings, numbered and sorted by rent.

    Only listings that have coordinates and meet the minimum rent are included.
    """
    listings = spark.read.parquet(f"{data_dir}/rental_listings.parquet")
    return clean_rentals(city_rentals(listings))


def run_rental_cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the listings removed by each cleaning step."""
    listings = spark.read.parquet(f"{data_dir}/rental_listings.parquet")
    return compute_cleaning_funnel(listings)


def run_listing_rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find raw listings with missing rent, invalid coordinates or dates, or inconsistent values."""
    listings = spark.read.parquet(f"{data_dir}/rental_listings.parquet")
    return find_rule_violations(listings)
