"""Dashboard star schema: sales and listing fact tables with shared area and month dimensions.

Each refresh writes all four tables to a new ``version-<n>`` directory, validates them, and only
then writes a publish marker. Readers use the latest published version, so they never mix facts and
dimensions from different refreshes and are unaffected by a failed refresh. Only one job may refresh
a model at a time. Older versions are retained until their owner deletes them.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelworks.functions import parse_date
from parcelworks.fx.exchange_rates import REPORT_DATE, build_usd_rates
from parcelworks.operators.ordering import number_rows
from parcelworks.rentals.cleaning import RentalRules, prepare_market_listings
from parcelworks.sales.cleaning import SalesRules, prepare_dated_sales
from parcelworks.sources import filesystem
from parcelworks.workspace import new_scratch_path, stored

SALES, LISTINGS, AREAS, MONTHS = TABLES = (
    "fact_sales",
    "fact_listings",
    "dim_area",
    "dim_month",
)
# Unknown-member key, used for unnamed areas and for the month of listings with no parseable date.
UNKNOWN_KEY = 0

_DIMENSION_KEYS = {AREAS: "area_key", MONTHS: "month_key"}
_PREFIX = "version-"
_PUBLISHED = "_PUBLISHED"


class ReferentialIntegrityError(ValueError):
    """Raised when a fact row matches zero or multiple rows of a dimension."""


class DashboardModel:
    """A versioned star schema of the four ``TABLES``, stored under ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def refresh(
        self,
        valuations: DataFrame,
        listings: DataFrame,
        rates: DataFrame,
        sales_rules: SalesRules = SalesRules(),
        rental_rules: RentalRules = RentalRules(),
    ) -> str:
        """Publish a full refresh with one fact per cleaned sale and listing; return its directory.

        ``rates`` comes from ``build_usd_rates``. Area keys are permanent, even without any facts.
        """
        facts = {
            SALES: _build_sale_facts(valuations, sales_rules),
            LISTINGS: stored(_build_listing_facts(listings, rental_rules)),
        }
        sale_keys_df, listing_keys_df = (
            df.select("area_name", "month_start") for df in facts.values()
        )
        area_months_df = stored(sale_keys_df.union(listing_keys_df).distinct())
        version_dir = f"{self.path}/{_PREFIX}{max(self._versions(), default=0) + 1}"
        staged_tables = {}

        def write_table(name: str, df: DataFrame) -> None:
            df.write.parquet(f"{version_dir}/{name}")
            staged_tables[name] = self.spark.read.schema(df.schema).parquet(
                f"{version_dir}/{name}"
            )

        write_table(AREAS, _area_dimension(area_months_df, self._known_areas()))
        write_table(MONTHS, _build_month_dimension(area_months_df, rates))
        areas_df = staged_tables[AREAS]
        for name, fact_df in facts.items():
            joined_df = fact_df.join(
                areas_df, fact_df["area_name"].eqNullSafe(areas_df["area_name"]), "left"
            )
            write_table(
                name,
                joined_df.select("*", _month_key()).drop("area_name", "month_start"),
            )
        check_referential_integrity(staged_tables)
        filesystem.write_text(self.spark, f"{version_dir}/{_PUBLISHED}", "")
        return version_dir

    def published_folder(self) -> str | None:
        """Return the directory of the latest published version, or ``None`` if there is none."""
        version_dirs = (
            f"{self.path}/{_PREFIX}{n}" for n in sorted(self._versions(), reverse=True)
        )
        published_dirs = (
            d
            for d in version_dirs
            if filesystem.exists(self.spark, f"{d}/{_PUBLISHED}")
        )
        return next(published_dirs, None)

    def tables(self) -> dict[str, DataFrame]:
        """Read all tables from the latest published version, keyed by table name."""
        version_dir = self.published_folder()
        if version_dir is None:
            raise FileNotFoundError(f"no dashboard model is published in {self.path}")
        return {
            name: self.spark.read.parquet(f"{version_dir}/{name}") for name in TABLES
        }

    def by_area_and_month(self) -> DataFrame:
        """Return counts and averages of published facts by area and month, with the euro rate."""
        tables = self.tables()
        keys = list(_DIMENSION_KEYS.values())
        sales_df = tables[SALES].select(
            *keys, F.lit(True).alias("is_sale"), "actual_worth"
        )
        listings_df = tables[LISTINGS].select(
            *keys, F.lit(False).alias("is_sale"), "rent"
        )
        measures = {
            "sales": F.count_if("is_sale"),
            "average_sales_price": F.avg("actual_worth"),
            "listings": F.count_if(~F.col("is_sale")),
            "avg_rent": F.avg("rent"),
        }
        return (
            sales_df.unionByName(listings_df, allowMissingColumns=True)
            .groupBy(*keys)
            .agg(*(measure.alias(name) for name, measure in measures.items()))
            .join(tables[AREAS], "area_key")
            .join(tables[MONTHS], "month_key")
            .select("area_key", "area_name", "month_start", *measures, "usd_eur")
        )

    def _versions(self) -> list[int]:
        names = filesystem.list_names(self.spark, self.path)
        return [
            int(name.removeprefix(_PREFIX))
            for name in names
            if name.startswith(_PREFIX)
        ]

    def _known_areas(self) -> DataFrame:
        if version_dir := self.published_folder():
            return self.spark.read.parquet(f"{version_dir}/{AREAS}")
        return self.spark.range(1).select(
            F.lit(UNKNOWN_KEY).cast("long").alias("area_key"),
            F.lit(None).cast("string").alias("area_name"),
        )


def check_referential_integrity(tables: Mapping[str, DataFrame]) -> None:
    """Raise ``ReferentialIntegrityError`` unless each fact matches exactly one row per dimension."""
    for dimension, key in _DIMENSION_KEYS.items():
        fact_keys_df = (
            tables[SALES].select(key).union(tables[LISTINGS].select(key)).distinct()
        )
        unique_keys_df = (
            tables[dimension].groupBy(key).count().filter(F.col("count") == 1)
        )
        if violation := fact_keys_df.join(unique_keys_df, key, "left_anti").first():
            raise ReferentialIntegrityError(
                f"{key} {violation[key]} is not in {dimension} exactly once"
            )


def _build_sale_facts(valuations: DataFrame, rules: SalesRules) -> DataFrame:
    return prepare_dated_sales(valuations, rules).withColumns(
        {
            "area_name": _area_name("area_name_en"),
            "month_start": F.trunc("sale_date", "month"),
        }
    )


def _build_listing_facts(listings: DataFrame, rules: RentalRules) -> DataFrame:
    """Build listing facts, taking each month from the posting that survives deduplication."""
    dated_df = listings.withColumn(
        "month_start", F.trunc(parse_date("posted_date"), "month")
    )
    cleaned_df = prepare_market_listings(dated_df, rules, carry=["month_start"])
    return cleaned_df.withColumn("area_name", _area_name("location"))


def _area_name(cleaned_col: str) -> Column:
    return F.nullif(F.col(cleaned_col), F.lit(""))


def _month_key() -> Column:
    """Encode ``month_start`` as a YYYYMM integer key, such as 202401."""
    year_month = F.year("month_start") * 100 + F.month("month_start")
    return F.coalesce(year_month, F.lit(UNKNOWN_KEY)).alias("month_key")


def _area_dimension(area_months_df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Append new areas to the dimension, assigning surrogate keys after the current maximum."""
    names_df = area_months_df.select("area_name").dropna().distinct()
    new_areas_df = number_rows(
        stored(names_df.join(existing_df, "area_name", "left_anti")),
        ["area_name"],
        "number",
    )
    max_key = existing_df.agg(F.max("area_key")).first()[0]
    return existing_df.union(
        new_areas_df.select(F.col("number") + max_key, "area_name")
    )


def _build_month_dimension(area_months_df: DataFrame, rates: DataFrame) -> DataFrame:
    """Return every month that has facts or rates, with the exchange rates for its first day."""
    monthly_rates_df = rates.filter(F.dayofmonth("obs_date") == 1)
    monthly_rates_df = monthly_rates_df.withColumnRenamed("obs_date", "month_start")
    months_df = (
        area_months_df.select("month_start")
        .distinct()
        .join(monthly_rates_df, "month_start", "full")
    )
    return months_df.select(_month_key(), "*")


# Job entry points that read their input tables from a data directory.


def run_dashboard_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the dashboard star schema and return its summary by area and month."""
    valuations = spark.read.parquet(f"{data_dir}/valuations.parquet")
    listings = spark.read.parquet(f"{data_dir}/rental_listings.parquet")
    observations = spark.read.parquet(f"{data_dir}/fx_observations.parquet")
    rates = build_usd_rates(observations, as_of=REPORT_DATE)
    model = DashboardModel(spark, new_scratch_path(spark, "dashboard"))
    model.refresh(valuations, listings, rates)
    return model.by_area_and_month()
