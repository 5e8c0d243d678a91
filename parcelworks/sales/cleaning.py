"""Transform raw registry valuations into clean sales in US dollars.

The order of the steps matters. Filters compare raw text, so ``" flat"`` does not match ``"Flat"``.
Row labels are assigned before invalid rows are dropped, so gaps in them identify dropped rows.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial, reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelworks.currencies import AED_PER_USD
from parcelworks.functions import (
    DATE_LAYOUTS,
    ISO_DATE,
    PADDED_DATE,
    format_padded_date,
    is_positive_finite,
    missing_to_null,
    parse_date,
    ratio,
    tidy,
    to_text,
)
from parcelworks.operators.frames import (
    convert_currency,
    detect_date_format,
    differs_or_null,
    map_columns,
    move_column,
    null_nans,
)
from parcelworks.operators.metrics import RunMetrics, RowCounter
from parcelworks.operators.ordering import number_rows, number_subsets
from parcelworks.sources.outputs import (
    UNNAMED_LABEL_COLUMNS,
    read_csv,
    replace_csv,
    replace_table,
)
from parcelworks.sources.tables import VALUATION_RECORD_SCHEMA
from parcelworks.workspace import materialize, new_scratch_path

logger = logging.getLogger(__name__)

# Columns that must be non-null in a valid sale, and text columns to normalize.
REQUIRED_COLUMNS = ("instance_date", "actual_worth", "property_type_en", "area_name_en")
TEXT_COLUMNS = (
    "row_status_code",
    "property_type_en",
    "property_sub_type_en",
    "area_name_en",
)

SALES_TABLE = "sales_data"
CLEAN_SALES_SCHEMA = f"{VALUATION_RECORD_SCHEMA}, worth_per_sqft double"


@dataclass(frozen=True)
class SalesRules:
    """Configuration for filtering valuations and parsing them as sales.

    If ``date_layout`` is unset, the format for the whole table is inferred from the first dated row
    by ``order_by``. Setting it saves a scan and is required for streams, which have no first row.
    ``date_layouts`` lists the candidate formats for inference and for ``"mixed"`` mode. A zero area
    yields an infinite price per square foot, or null if ``infinite_prices`` is false.
    """

    excluded_type: str = "Land"
    subtypes: tuple[str, ...] = (
        "Flat",
        "Office",
        "Villa",
        "Hotel Apartment",
        "Hotel Rooms",
        "Buildings",
    )
    incomplete_statuses: tuple[str, ...] = ("COMMITTED", "ENTERED")
    aed_per_usd: float = AED_PER_USD
    date_layout: str | None = None
    order_by: tuple[str, ...] = ("row_id",)
    date_layouts: tuple[str, ...] = DATE_LAYOUTS
    infinite_prices: bool = True

    def keeps_type(self) -> Column:
        """Return a predicate matching property types other than the excluded one, or null."""
        return differs_or_null("property_type_en", self.excluded_type)

    def keeps_subtype(self) -> Column:
        """Return a predicate matching the allowed subtypes (homes and offices by default)."""
        return F.col("property_sub_type_en").isin(*self.subtypes)

    def sale_date(self) -> Column:
        """Parse ``instance_date`` once the format is resolved; unparseable values become null."""
        return parse_date("instance_date", self.date_layout, self.date_layouts)

    def is_incomplete(self) -> Column:
        """Return a predicate matching valuations that are still in progress."""
        return F.col("row_status_code").isin(*self.incomplete_statuses)


DEFAULT_RULES = SalesRules()
ISO_DATE_RULES = SalesRules(date_layout=ISO_DATE)


def require_date_format(rules: SalesRules) -> SalesRules:
    """Validate that the rules specify a date format, as required for multi-batch input."""
    if rules.date_layout is None:
        raise ValueError(
            "name a date_layout, so that every batch is read in the same one"
        )
    return rules


def resolve_date_format(valuations: DataFrame, rules: SalesRules) -> SalesRules:
    """Return the rules with the date format inferred from the data, unless it is already set."""
    if rules.date_layout is not None:
        return rules
    filtered = valuations.filter(rules.keeps_type() & rules.keeps_subtype())
    date_format = detect_date_format(
        filtered, "instance_date", rules.order_by, rules.date_layouts
    )
    return replace(rules, date_layout=date_format)


def built_properties(
    valuations: DataFrame, rules: SalesRules = DEFAULT_RULES
) -> DataFrame:
    """Filter to homes and offices and parse ``instance_date``; unparseable dates become null."""
    sale_date = resolve_date_format(valuations, rules).sale_date()
    filtered = valuations.filter(rules.keeps_type() & rules.keeps_subtype())
    return null_nans(filtered).withColumn("instance_date", sale_date)


def standardise(properties: DataFrame, rules: SalesRules = DEFAULT_RULES) -> DataFrame:
    """Convert to USD, drop invalid rows, normalize text and add ``worth_per_sqft``."""
    converted = convert_currency(properties, ["actual_worth"], rules.aed_per_usd)
    valid = converted.filter(
        reduce(and_, (F.col(name).isNotNull() for name in REQUIRED_COLUMNS))
    )
    normalized = map_columns(valid, TEXT_COLUMNS, lambda column: tidy(to_text(column)))
    unit_price = ratio("actual_worth", "actual_area", infinite=rules.infinite_prices)
    return normalized.withColumn("worth_per_sqft", unit_price)


def with_formatted_date(sales: DataFrame) -> DataFrame:
    """Format ``instance_date`` as ``MM/dd/yyyy``, the format used in published sales."""
    return sales.withColumn("instance_date", format_padded_date("instance_date"))


def clean_sales(valuations: DataFrame, rules: SalesRules = DEFAULT_RULES) -> DataFrame:
    """Clean sales for publishing, with ``row_label`` first; extra columns pass through."""
    numbered = number_rows(built_properties(valuations, rules), rules.order_by)
    return with_formatted_date(standardise(numbered, rules))


class InstrumentedSales:
    """The output of ``clean_sales`` as ``rows``, instrumented to collect metrics when written.

    After the write, ``metrics`` covers the ``built_properties`` and ``clean_sales`` stages.
    ``incomplete`` holds the output of ``incomplete_sales``, numbered using the same partitioning.
    """

    def __init__(self, valuations: DataFrame, rules: SalesRules = DEFAULT_RULES):
        self._rules = rules = resolve_date_format(valuations, rules)
        self.metrics = RunMetrics(valuations.sparkSession)
        observe = partial(self.metrics.watch, ignore=["row_label", *rules.order_by])
        filtered = valuations.filter(rules.keeps_type() & rules.keeps_subtype())
        # Number the rows first, so that all metrics are collected downstream of that shuffle.
        subset_filters = [F.lit(True), rules.is_incomplete()]
        numbered, in_progress = number_subsets(filtered, rules.order_by, subset_filters)
        self.incomplete = with_formatted_date(built_properties(in_progress, rules))
        self._undated = RowCounter(numbered, F.col("instance_date").isNull())
        properties = observe(
            "built_properties", built_properties(self._undated.rows, rules)
        )
        self.rows = observe(
            "clean_sales", with_formatted_date(standardise(properties, rules))
        )

    def report_misfit_dates(self) -> int:
        """Return the unparseable date count and warn if nonzero. Call after writing ``rows``."""
        _, input_nulls = self._undated.counts()
        failures = (
            self.metrics.null_counts("built_properties")["instance_date"] - input_nulls
        )
        if failures:
            logger.warning(
                "%d dates do not fit the layout %r", failures, self._rules.date_layout
            )
        return failures


def incomplete_sales(
    valuations: DataFrame, rules: SalesRules = DEFAULT_RULES
) -> DataFrame:
    """Return in-progress valuations with row labels and formatted dates, otherwise raw (in AED)."""
    in_progress = built_properties(valuations, rules).filter(rules.is_incomplete())
    return with_formatted_date(number_rows(in_progress, rules.order_by))


def prepare_dated_sales(
    valuations: DataFrame, rules: SalesRules = DEFAULT_RULES
) -> DataFrame:
    """Return clean sales with ``sale_date`` and ``year``; omit row labels to avoid a shuffle."""
    sales = standardise(built_properties(valuations, rules), rules)
    dated = sales.withColumnRenamed("instance_date", "sale_date")
    return dated.withColumn("year", F.year("sale_date"))


def with_unit_price(sales: DataFrame) -> DataFrame:
    """Filter to sales with positive, finite worth and area, so ``worth_per_sqft`` is valid."""
    return sales.filter(
        is_positive_finite("actual_worth") & is_positive_finite("actual_area")
    )


# The clean sales CSV, the analysis table derived from it, and the two yearly price reports.


def save_clean_sales(
    sales: DataFrame, output_dir: str, lineage_cols: Sequence[str] = ("row_id",)
) -> str:
    """Overwrite ``<output_dir>/clean_sales_csv``, omitting ``lineage_cols``; return its path."""
    return replace_csv(
        sales.drop(*lineage_cols), output_dir, "clean_sales_csv", label="row_label"
    )


def load_clean_sales(spark: SparkSession, path: str) -> DataFrame:
    """Read the clean sales CSV, drop the row label and add ``year`` as the second column."""
    sales = read_csv(spark, path, CLEAN_SALES_SCHEMA).drop(*UNNAMED_LABEL_COLUMNS)
    year = F.year(parse_date("instance_date", PADDED_DATE))
    return move_column(sales.withColumn("year", year), "year", 1)


def yearly_average_price(sales: DataFrame, group_col: str) -> DataFrame:
    """Compute the average sale price by year and ``group_col``, regardless of status.

    Missing-value tokens are grouped as null, as they are in the analysis table, so the result is
    the same with or without a CSV round trip.
    """
    grouped = sales.groupBy("year", missing_to_null(group_col).alias(group_col))
    return grouped.agg(F.avg("actual_worth").alias("average_sales_price"))


# Job entry points that read tables from a data directory.


def run_clean_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return home and office sales in USD with normalized dates and names; also save as CSV."""
    valuations = spark.read.parquet(f"{data_dir}/valuations.parquet")
    sales = materialize(clean_sales(valuations))
    save_clean_sales(sales, new_scratch_path(spark, "sales"))
    return sales


def run_incomplete_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valuations of homes and offices that are still in progress."""
    valuations = spark.read.parquet(f"{data_dir}/valuations.parquet")
    return incomplete_sales(valuations)


def run_prepare_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the ``sales_data`` table from the saved clean sales, with a ``year`` column."""
    valuations = spark.read.parquet(f"{data_dir}/valuations.parquet")
    output_dir = new_scratch_path(spark, "sales")
    sales = clean_sales(valuations)
    reloaded = load_clean_sales(spark, save_clean_sales(sales, output_dir))
    return replace_table(reloaded, SALES_TABLE, output_dir)


def run_avg_price_by_year_subtype(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the average sale price in USD by year and subtype."""
    valuations = spark.read.parquet(f"{data_dir}/valuations.parquet")
    return yearly_average_price(prepare_dated_sales(valuations), "property_sub_type_en")


def run_avg_price_by_year_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the average sale price in USD by year and area."""
    valuations = spark.read.parquet(f"{data_dir}/valuations.parquet")
    return yearly_average_price(prepare_dated_sales(valuations), "area_name_en")
