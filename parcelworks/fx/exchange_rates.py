"""Exchange rates: download parsing, the monthly USD rate table, and series history analytics."""

import datetime as dt
import logging
import math
from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from parcelworks.currencies import AED_PEG, USD_QUOTED_SERIES, SERIES_CURRENCIES
from parcelworks.functions import (
    format_short_date,
    is_finite,
    is_positive_finite,
    month_name,
    month_index,
    parse_date,
    parse_number,
    reciprocal,
)
from parcelworks.operators.frames import (
    pivot_series,
    forward_fill,
    last_per_key,
    null_nans,
    rename_columns,
    through_month_of,
)
from parcelworks.operators.ordering import with_group_positions
from parcelworks.sources import filesystem
from parcelworks.sources.archive import restore_files
from parcelworks.sources.deliveries import extract_partition_value, read_files
from parcelworks.sources.outputs import replace_csv, set_aside
from parcelworks.workspace import materialize, new_scratch_path

logger = logging.getLogger(__name__)

# Each file names its value column after its series, so the columns are declared by position.
DOWNLOAD_LINE_SCHEMA = "obs_date string, value string"

HISTORY_START = dt.date(2010, 1, 1)

# Fixed as-of date for reports on stored market data, so results do not depend on the run date.
REPORT_DATE = dt.date(2025, 5, 15)


# Downloaded exchange-rate series: two-column CSV files, partitioned by ``series_id=<code>``.
#
# A failed download may be empty, contain an error page, or be truncated mid-line.


def read_downloads(
    spark: SparkSession, base_dir: str, series_ids: Sequence[str]
) -> DataFrame:
    """Read one row per downloaded file, listing only the partitions for ``series_ids``."""
    partition_dirs = (f"{base_dir}/series_id={series_id}" for series_id in series_ids)
    files = read_files(
        spark, *(path for path in partition_dirs if filesystem.exists(spark, path))
    )
    return files.select(extract_partition_value("series_id").alias("series_id"), "*")


def _has_valid_header() -> Column:
    """Check that ``content`` starts with a two-column header naming its series."""
    value_header = F.regexp_extract("content", r"\A[^,\n]*+,([^,\n]*?)(?:\r?\n|\z)", 1)
    return value_header == F.col("series_id")


def unusable_downloads(files: DataFrame) -> DataFrame:
    """Return the files that are empty or have an invalid header, with a ``reason`` column."""
    reason = F.when(F.col("content").rlike(r"\S"), "wrong_header").otherwise("empty")
    return (
        files.filter(~_has_valid_header()).withColumn("reason", reason).drop("content")
    )


def parse_downloaded_rates(
    files: DataFrame, start: dt.date, as_of: dt.date | None = None
) -> DataFrame:
    """Parse valid files into observations within the date range; unpublished values are null."""
    source_cols = ["series_id", "file_id", "file_path"]
    lines = files.filter(_has_valid_header()).select(
        *source_cols,
        F.posexplode(F.split("content", r"\r?\n")).alias("line_no", "line"),
    )
    has_two_fields = F.col("line").rlike(r"\A[^,]*+,[^,]*+\z")
    fields = F.from_csv("line", F.lit(DOWNLOAD_LINE_SCHEMA), {"quote": ""})
    value = parse_number("value", DoubleType())
    return (
        lines.filter((F.col("line_no") > 0) & has_two_fields)
        .select(*source_cols, "line_no", F.inline(F.array(fields)))
        .withColumns(
            {
                "obs_date": parse_date("obs_date"),
                "value": F.when(is_finite(value), value),
            }
        )
        .filter(through_month_of("obs_date", start, as_of))
    )


def with_availability(rates: DataFrame, series_ids: Sequence[str]) -> DataFrame:
    """Mark existing rates ``ok`` and add an ``unavailable`` row for each series with no rates."""
    requested = rates.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(list(series_ids))).alias("series_id"),
        F.lit("unavailable").alias("status"),
    )
    missing = requested.join(
        rates.select("series_id").distinct(), "series_id", "left_anti"
    )
    available = rates.select(
        "series_id", F.lit("ok").alias("status"), "file_id", "obs_date", "value"
    )
    return available.unionByName(missing, allowMissingColumns=True)


def summarize_download_health(downloads: DataFrame) -> DataFrame:
    """Count failed downloads per series, flagging it as stale if its latest download failed."""
    usable_at = F.when(_has_valid_header(), F.col("fetched_at"))
    return downloads.groupBy("series_id").agg(
        F.count("*").alias("downloads"),
        (F.count("*") - F.count(usable_at)).alias("failed"),
        F.max(usable_at).alias("last_usable_at"),
        (~F.max(usable_at).eqNullSafe(F.max("fetched_at"))).alias("stale"),
    )


# Wide monthly table of foreign currency units per US dollar.


class MissingSeriesError(ValueError):
    """A configured series has no observations in the date range; ``rates`` is the partial result."""

    def __init__(self, missing_ids: list[str], rates: DataFrame):
        super().__init__(f"no observations in the range for {', '.join(missing_ids)}")
        self.rates = rates


def get_latest_observations(
    observations: DataFrame, newest_by: str = "fetched_at"
) -> DataFrame:
    """Return the latest observation per series and date, even if its value is null (withdrawn)."""
    return last_per_key(null_nans(observations), ["series_id", "obs_date"], [newest_by])


def normalize_usd_quotes(
    rates: DataFrame, usd_quoted_series: Collection[str] = USD_QUOTED_SERIES
) -> DataFrame:
    """Invert USD-quoted series so that all rates are in foreign currency units per US dollar."""
    inverted = F.when(F.col("series_id").isin(*usd_quoted_series), reciprocal("value"))
    return rates.withColumn("value", inverted.otherwise(F.col("value")))


def build_usd_rates(
    observations: DataFrame,
    start: dt.date = HISTORY_START,
    as_of: dt.date | None = None,
    *,
    series_currencies: Mapping[str, str] = SERIES_CURRENCIES,
    usd_quoted_series: Collection[str] = USD_QUOTED_SERIES,
    newest_by: str = "fetched_at",
) -> DataFrame:
    """Pivot to ``obs_date``, the pegged AED rate, and one ``usd_<currency>`` column per series.

    The date range ends on the first of the month of ``as_of`` (default: today), and the result has
    at most one row per date. Gaps in a series are null, but a series with no observations in the
    range raises ``MissingSeriesError`` instead of producing an all-null column.
    """
    is_requested = F.col("series_id").isin(*series_currencies) & through_month_of(
        "obs_date", start, as_of
    )
    latest = materialize(
        get_latest_observations(observations.filter(is_requested), newest_by)
    )
    column_names = {
        series_id: f"usd_{currency.lower()}"
        for series_id, currency in series_currencies.items()
    }
    quotes = normalize_usd_quotes(latest, usd_quoted_series)
    pivoted = pivot_series(quotes, "obs_date", "series_id", "value", column_names)
    rates = pivoted.select(
        "obs_date", F.lit(AED_PEG).alias("usd_aed"), *column_names.values()
    )
    observed_ids = latest.agg(F.collect_set("series_id")).first()[0]
    if missing_ids := [
        series_id for series_id in series_currencies if series_id not in observed_ids
    ]:
        raise MissingSeriesError(missing_ids, rates)
    return rates


def with_calendar_labels(rates: DataFrame) -> DataFrame:
    """Sort ``build_usd_rates`` output by ``obs_date`` and replace it with ``date, year, month``."""
    return rates.orderBy("obs_date").select(
        format_short_date("obs_date").alias("date"),
        F.year("obs_date").alias("year"),
        month_name("obs_date").alias("month"),
        *rates.drop("obs_date").columns,
    )


def unpivot_valid_rates(rates: DataFrame) -> DataFrame:
    """Unpivot positive, finite rates from ``build_usd_rates`` to ``obs_date, currency, rate``."""
    unpivoted = rates.unpivot("obs_date", None, "currency", "rate").filter(
        is_positive_finite("rate")
    )
    return unpivoted.withColumn(
        "currency", F.upper(F.substring_index("currency", "_", -1))
    )


# CSV export of the exchange-rate table.


def format_rate_export(rates: DataFrame) -> DataFrame:
    """Rename columns to ``Date,Year,Month,USD_AED,...``; one row per date fits in one partition."""
    headers = {
        name: name.upper() if name.startswith("usd_") else name.title()
        for name in rates.columns
    }
    return rename_columns(rates, headers).coalesce(1)


def save_monthly_fx(rates: DataFrame, output_dir: str) -> int:
    """Overwrite ``<output_dir>/monthly_fx_csv``; log and return the number of rows written."""
    path = replace_csv(format_rate_export(rates), output_dir, "monthly_fx_csv")
    row_count = rates.count()
    logger.info("saved %d rows to %s", row_count, path)
    return row_count


# Analytics over the full download archive: monthly panels, risk measures and revisions.


def build_monthly_panel(observations: DataFrame) -> DataFrame:
    """Average each series by month, as originally quoted, and forward-fill missing months."""
    monthly_averages = (
        get_latest_observations(observations)
        .filter(is_positive_finite("value"))
        .groupBy("series_id", F.trunc("obs_date", "month").alias("observed_in"))
        .agg(F.count("*").alias("values"), F.avg("value").alias("rate"))
    )
    months_stale = month_index("month_start") - month_index("observed_in")
    return forward_fill(
        monthly_averages, ["series_id"], "observed_in", "month_start", "month"
    ).select(
        "series_id",
        "month_start",
        F.when(months_stale == 0, F.col("values")).otherwise(0).alias("observations"),
        "rate",
        months_stale.alias("months_stale"),
    )


def compute_risk_measures(panel: DataFrame, window_months: int = 12) -> DataFrame:
    """Compute change, annualised volatility and peak ratio for each ``build_monthly_panel`` row."""
    series_window = Window.partitionBy("series_id").orderBy("month_start")
    rolling_window = series_window.rowsBetween(1 - window_months, 0)
    log_return = F.log("change_factor")
    has_full_window = F.count(log_return).over(rolling_window) == window_months
    return panel.withColumn(
        "change_factor", F.col("rate") / F.lag("rate").over(series_window)
    ).select(
        "series_id",
        "month_start",
        "change_factor",
        F.when(
            has_full_window,
            F.stddev_samp(log_return).over(rolling_window) * math.sqrt(12),
        ).alias("volatility"),
        (F.col("rate") / F.max("rate").over(series_window)).alias("peak_ratio"),
    )


def build_revision_log(observations: DataFrame) -> DataFrame:
    """Return every value that differs from the previous download of the same series and date."""
    key_cols = ["series_id", "obs_date"]
    downloads = materialize(
        null_nans(observations).select(*key_cols, "fetched_at", "value").distinct()
    )
    ordered = with_group_positions(
        downloads, key_cols, ["fetched_at"], neighbours=["fetched_at", "value"]
    )
    is_revised = F.col("previous").isNotNull() & ~F.col("value").eqNullSafe(
        F.col("previous.value")
    )
    return ordered.filter(is_revised).select(
        *key_cols,
        "fetched_at",
        F.col("previous.fetched_at").alias("previous_fetched_at"),
        F.col("previous.value").alias("old_value"),
        F.col("value").alias("new_value"),
    )


# Job entry points that read their input tables from a data directory.


def run_fx_series_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the downloads of the configured series, quarantining invalid files."""
    fx_files = spark.read.parquet(f"{data_dir}/fx_files.parquet")
    series_ids = list(SERIES_CURRENCIES)
    archive = fx_files.filter(F.col("series_id").isin(series_ids))
    download_dir = restore_files(archive, ["series_id", "file_id"])
    files = read_downloads(spark, download_dir, series_ids)
    set_aside(
        unusable_downloads(files), new_scratch_path(spark, "fx"), "unusable_downloads"
    )
    rates = parse_downloaded_rates(files, HISTORY_START, REPORT_DATE)
    return with_availability(materialize(rates.drop("file_path")), series_ids)


def run_fx_download_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of failed downloads per series and whether the latest one failed."""
    fx_files = spark.read.parquet(f"{data_dir}/fx_files.parquet")
    return summarize_download_health(fx_files)


def run_fx_monthly_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample every archived series, daily or monthly, to a gap-free monthly calendar."""
    observations = spark.read.parquet(f"{data_dir}/fx_observations.parquet")
    return build_monthly_panel(observations)


def run_fx_risk_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly change, rolling volatility and drawdown (as a ratio to peak) per series."""
    return compute_risk_measures(run_fx_monthly_panel(spark, data_dir))


def run_fx_revision_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report every rate revised between downloads, to explain why a rebuilt table differs."""
    observations = spark.read.parquet(f"{data_dir}/fx_observations.parquet")
    return build_revision_log(observations)
