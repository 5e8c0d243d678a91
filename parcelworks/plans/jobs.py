"""The sales, rental and exchange-rate jobs.

Each job overwrites only its own named outputs inside ``output_dir``, so reruns are safe and
several jobs can share a directory.
"""

import datetime as dt
import logging
from collections.abc import Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelworks.currencies import SERIES_CURRENCIES
from parcelworks.functions import ALL_DATE_LAYOUTS, MIXED_LAYOUTS
from parcelworks.fx.exchange_rates import (
    HISTORY_START,
    REPORT_DATE,
    MissingSeriesError,
    build_usd_rates,
    parse_downloaded_rates,
    read_downloads,
    save_monthly_fx,
    unusable_downloads,
    with_calendar_labels,
)
from parcelworks.market.holdings import RENTS_TABLE, register_cash_flows
from parcelworks.operators.metrics import RunMetrics
from parcelworks.rentals import cleaning
from parcelworks.rentals.cleaning import (
    RENTALS_TABLE,
    RentalRules,
    city_rentals,
    distinct_rentals,
    number_by_rent,
    standardise_rentals,
)
from parcelworks.rentals.rents import (
    average_rent,
    lowest_rent_levels,
    rent_summary_by_city,
)
from parcelworks.sales.cleaning import (
    CLEAN_SALES_SCHEMA,
    DEFAULT_RULES,
    SALES_TABLE,
    InstrumentedSales,
    SalesRules,
    load_clean_sales,
    save_clean_sales,
    yearly_average_price,
)
from parcelworks.sales.quality import count_categories
from parcelworks.sources.archive import restore_files
from parcelworks.sources.deliveries import (
    DELIVERY_ORDER,
    extract_partition_value,
    quarantine,
    read_deliveries,
)
from parcelworks.sources.extra_fields import register_extra_field
from parcelworks.sources.outputs import (
    read_csv,
    replace_csv,
    replace_table,
    set_aside,
    write_single_csv,
)
from parcelworks.sources.saved_tables import SavedTables
from parcelworks.sources.tables import LISTING_RECORD_SCHEMA, VALUATION_RECORD_SCHEMA
from parcelworks.workspace import run_concurrently, materialize, new_scratch_path

logger = logging.getLogger(__name__)


def _save_reports(
    reports: dict[str, DataFrame], output_dir: str
) -> dict[str, DataFrame]:
    reports_dir = f"{output_dir}/reports"
    run_concurrently(
        *(
            partial(replace_csv, report, reports_dir, name)
            for name, report in reports.items()
        )
    )
    return reports


def export_sales_file(
    valuations: DataFrame, path: str, rules: SalesRules = DEFAULT_RULES
) -> int:
    """Write clean sales to a single sorted CSV file and return the number of unparseable dates."""
    sales = InstrumentedSales(valuations, rules)
    write_single_csv(sales.rows.drop(*rules.order_by), path, label="row_label")
    return sales.report_misfit_dates()


def publish_sales(
    valuations: DataFrame, output_dir: str, rules: SalesRules = DEFAULT_RULES
) -> dict[str, DataFrame]:
    """Clean raw valuations and write the clean CSV, the ``sales_data`` table and five reports.

    The reports cover yearly average prices by subtype and by area, category counts, incomplete
    valuations and run metrics, which are collected during the CSV write. Returns the table and
    the reports, keyed by name.
    """
    spark = valuations.sparkSession
    sales = InstrumentedSales(valuations, rules)

    def publish_clean() -> dict[str, DataFrame]:
        csv_path = save_clean_sales(sales.rows, output_dir, rules.order_by)
        sales.report_misfit_dates()
        sales_df = replace_table(
            load_clean_sales(spark, csv_path), SALES_TABLE, output_dir
        )
        reports = {
            "avg_price_by_year_subtype": yearly_average_price(
                sales_df, "property_sub_type_en"
            ),
            "avg_price_by_year_area": yearly_average_price(sales_df, "area_name_en"),
            "sales_run_metrics": sales.metrics.report(),
        }
        return {SALES_TABLE: sales_df, **_save_reports(reports, output_dir)}

    def publish_incomplete() -> dict[str, DataFrame]:
        incomplete_df = sales.incomplete.drop(*rules.order_by)
        replace_csv(
            incomplete_df,
            f"{output_dir}/reports",
            "incomplete_sales",
            label="row_label",
        )
        return {"incomplete_sales": incomplete_df}

    def publish_counts() -> dict[str, DataFrame]:
        counts_df = count_categories(valuations, rules)
        return _save_reports({"sales_category_counts": counts_df}, output_dir)

    clean_outputs, incomplete_outputs, count_outputs = run_concurrently(
        publish_clean, publish_incomplete, publish_counts
    )
    return clean_outputs | incomplete_outputs | count_outputs


def run_sales_job(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    rules: SalesRules = DEFAULT_RULES,
    schema: str = VALUATION_RECORD_SCHEMA,
    *,
    single_file: bool = False,
) -> dict[str, DataFrame]:
    """Run ``publish_sales`` on a directory of input files and quarantine malformed records.

    If ``single_file`` is set, also write the clean sales to ``clean_sales.csv``.
    """
    deliveries = read_deliveries(spark, input_dir, schema)
    rules = replace(rules, order_by=DELIVERY_ORDER)
    if single_file:
        export_sales_file(deliveries.records, f"{output_dir}/clean_sales.csv", rules)
    outputs, _ = run_concurrently(
        partial(publish_sales, deliveries.records, output_dir, rules),
        partial(quarantine, deliveries, input_dir, output_dir, "valuations"),
    )
    return outputs


def publish_rentals(
    listings: DataFrame, output_dir: str, rules: RentalRules = cleaning.DEFAULT_RULES
) -> dict[str, DataFrame]:
    """Write the ``rental_data`` table, five reports and the clean dashboard CSV from raw listings.

    Null counts and run metrics are collected while the listings are written. Returns the table,
    the reports and ``clean_rentals`` (including its lineage columns), keyed by name.
    """
    metrics = RunMetrics(listings.sparkSession)
    observe = partial(metrics.watch, ignore=rules.order_by)
    city_df = observe("city_rentals", city_rentals(listings, rules))
    rentals_df = replace_table(city_df, RENTALS_TABLE, output_dir)

    def publish_clean() -> dict[str, DataFrame]:
        deduplicated_df = observe(
            "distinct_rentals", distinct_rentals(rentals_df, rules)
        )
        clean_df = number_by_rent(
            materialize(observe("clean_rentals", standardise_rentals(deduplicated_df))),
            rules,
        )
        replace_csv(
            clean_df.drop(*rules.order_by),
            output_dir,
            "clean_rentals_csv",
            label="row_label",
        )
        metrics_df = metrics.report()
        dedup_metrics_df = metrics_df.filter(F.col("stage") == "distinct_rentals")
        reports = {
            "rental_null_counts": dedup_metrics_df.select("column_name", "null_count"),
            "rental_run_metrics": metrics_df,
        }
        return {"clean_rentals": clean_df, **_save_reports(reports, output_dir)}

    def publish_overview() -> dict[str, DataFrame]:
        reports = {
            "rent_summary_by_city": rent_summary_by_city(rentals_df),
            "lowest_rent_levels": lowest_rent_levels(
                rentals_df, order_by=rules.order_by
            ),
            "average_rent": average_rent(rentals_df),
        }
        return _save_reports(reports, output_dir)

    clean_outputs, overview_outputs = run_concurrently(publish_clean, publish_overview)
    return {RENTALS_TABLE: rentals_df} | clean_outputs | overview_outputs


def run_rental_job(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    rules: RentalRules = cleaning.DEFAULT_RULES,
    schema: str = LISTING_RECORD_SCHEMA,
) -> dict[str, DataFrame]:
    """Run ``publish_rentals`` on a directory of input files and quarantine malformed records."""
    deliveries = read_deliveries(spark, input_dir, schema)
    rules = replace(rules, order_by=DELIVERY_ORDER)
    outputs, _ = run_concurrently(
        partial(publish_rentals, deliveries.records, output_dir, rules),
        partial(quarantine, deliveries, input_dir, output_dir, "listings"),
    )
    return outputs


def run_fx_job(
    observations: DataFrame,
    output_dir: str,
    start_date: dt.date = HISTORY_START,
    as_of: dt.date | None = None,
    *,
    newest_by: str = "fetched_at",
) -> DataFrame:
    """Build, save and return the monthly rate table up to the month of ``as_of`` (default: today).

    If a series is missing, the job fails before modifying the existing output.
    """
    rates_df = build_usd_rates(observations, start_date, as_of, newest_by=newest_by)
    monthly_fx_df = materialize(with_calendar_labels(rates_df))
    save_monthly_fx(monthly_fx_df, output_dir)
    return monthly_fx_df


def run_fx_download_job(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    start_date: dt.date = HISTORY_START,
    as_of: dt.date | None = None,
) -> DataFrame:
    """Run the exchange-rate job on downloaded files, reporting and skipping invalid ones.

    Each date uses the latest file, ordered by the ``fetched_at=<yyyyMMddHHmmss...>`` partition in
    its path, if present, then by ``file_id`` and path.
    """
    downloads = read_downloads(spark, input_dir, list(SERIES_CURRENCIES))
    set_aside(unusable_downloads(downloads), output_dir, "unusable_downloads")
    source_order = F.struct(
        extract_partition_value("fetched_at"), "file_id", "file_path", "line_no"
    ).alias("origin")
    rates_df = parse_downloaded_rates(downloads, start_date, as_of)
    observations = rates_df.select("series_id", "obs_date", "value", source_order)
    return run_fx_job(observations, output_dir, start_date, as_of, newest_by="origin")


def query_saved_tables(
    spark: SparkSession, output_dir: str, query: str, params: Sequence[object] = ()
) -> DataFrame:
    """Run SQL on the tables that earlier jobs saved in ``output_dir``, such as ``sales_data``.

    Tables are registered as read-only views in an isolated session, so no catalog is required or
    modified. ``params`` are bound to the query's ``?`` placeholders. The query may call
    ``extra_field``, and the table function ``cash_flows`` if the directory contains holdings.
    """
    tables = SavedTables(spark, output_dir)
    if not tables.names():
        raise FileNotFoundError(f"{output_dir} holds no saved table")
    session = tables.session()
    register_extra_field(session)
    if RENTS_TABLE in tables:
        register_cash_flows(session, tables.read(RENTS_TABLE))
    return session.sql(query, args=list(params))


# Job entry points that read their input tables from a data directory.


def run_sales_files_to_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the sales job on archived valuation files and return the union of both price reports."""
    valuation_files_df = spark.read.parquet(f"{data_dir}/valuation_files.parquet")
    input_dir = restore_files(valuation_files_df)
    outputs = run_sales_job(spark, input_dir, new_scratch_path(spark, "sales"))
    by_subtype_df, by_area_df = (
        outputs[f"avg_price_by_year_{dimension}"].select(F.lit(dimension), "*")
        for dimension in ("subtype", "area")
    )
    return by_subtype_df.union(by_area_df).toDF(
        "report", "year", "group_name", "average_sales_price"
    )


def run_sales_files_inspection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the sales job; return category counts and incomplete-sale counts by status and date."""
    valuation_files_df = spark.read.parquet(f"{data_dir}/valuation_files.parquet")
    output_dir = new_scratch_path(spark, "sales")
    run_sales_job(spark, restore_files(valuation_files_df), output_dir)
    counts_df = read_csv(
        spark, f"{output_dir}/reports/sales_category_counts", "row_count bigint"
    )
    incomplete_df = read_csv(spark, f"{output_dir}/reports/incomplete_sales")
    unpivoted_df = incomplete_df.unpivot(
        [], ["row_status_code", "instance_date"], "name", "value"
    ).dropna()
    return counts_df.union(
        unpivoted_df.groupBy(F.lit("incomplete"), "name", "value").count()
    )


def run_sales_single_file_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export clean sales to a single CSV file and read it back.

    All supported date formats are accepted, and infinite prices are disallowed.
    """
    valuations = spark.read.parquet(f"{data_dir}/valuations.parquet")
    rules = SalesRules(
        date_layout=MIXED_LAYOUTS, date_layouts=ALL_DATE_LAYOUTS, infinite_prices=False
    )
    path = f"{new_scratch_path(spark, 'export')}/clean_sales.csv"
    export_sales_file(valuations, path, rules)
    exported_sales = read_deliveries(
        spark, path, f"row_label bigint, {CLEAN_SALES_SCHEMA}", store=False
    )
    return exported_sales.records.drop("file_id", "file_path")


def run_rental_files_to_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the rental job on archived files; return the exported listings with lineage columns."""
    listing_files_df = spark.read.parquet(f"{data_dir}/listing_files.parquet")
    input_dir = restore_files(listing_files_df)
    outputs = run_rental_job(spark, input_dir, new_scratch_path(spark, "rentals"))
    return outputs["clean_rentals"].drop("file_path")


def run_cleaning_run_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-stage row and null counts, collected while the sales and rental jobs write."""
    valuations = spark.read.parquet(f"{data_dir}/valuations.parquet")
    listings = spark.read.parquet(f"{data_dir}/rental_listings.parquet")
    output_dir = new_scratch_path(spark, "market")
    sales_metrics_df = publish_sales(valuations, output_dir)["sales_run_metrics"]
    return sales_metrics_df.union(
        publish_rentals(listings, output_dir)["rental_run_metrics"]
    )


def run_monthly_fx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one row per month of per-USD rates for nine currencies and save the result as CSV."""
    observations = spark.read.parquet(f"{data_dir}/fx_observations.parquet")
    return run_fx_job(observations, new_scratch_path(spark, "fx"), as_of=REPORT_DATE)


def run_fx_files_to_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the exchange-rate job on archived downloads; ``saved`` is false if a series is missing."""
    fx_files_df = spark.read.parquet(f"{data_dir}/fx_files.parquet")
    series_files_df = fx_files_df.filter(F.col("series_id").isin(*SERIES_CURRENCIES))
    formatted_df = series_files_df.withColumn(
        "fetched_at", F.translate(F.col("fetched_at").cast("string"), "-: ", "")
    )
    input_dir = restore_files(formatted_df, ["series_id", "fetched_at", "file_id"])
    try:
        monthly_fx_df = run_fx_download_job(
            spark, input_dir, new_scratch_path(spark, "fx"), as_of=REPORT_DATE
        )
    except MissingSeriesError as exc:
        logger.error("the rate table was not saved: %s", exc)
        return with_calendar_labels(exc.rates).withColumn("saved", F.lit(False))
    return monthly_fx_df.withColumn("saved", F.lit(True))
