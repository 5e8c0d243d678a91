"""Restartable refresh of all datasets used by the market dashboards.

Each output is published as a unit with a commit marker (``RECEIPT``) recording the refresh ID, so
a restart can skip completed outputs. See ``sources.publishing`` for how the previous version is
handled.
"""

import datetime as dt
import json
from collections.abc import Callable, Collection
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelworks.fx.exchange_rates import (
    REPORT_DATE,
    format_rate_export,
    build_usd_rates,
    with_calendar_labels,
)
from parcelworks.plans.jobs import query_saved_tables
from parcelworks.rentals.cleaning import RENTALS_TABLE, city_rentals, clean_rentals
from parcelworks.sales.cleaning import SALES_TABLE, clean_sales, load_clean_sales
from parcelworks.sources import filesystem
from parcelworks.sources.outputs import read_csv, register_table, write_csv
from parcelworks.sources.publishing import RECEIPT, new_version
from parcelworks.workspace import new_scratch_path

SALES_OUTPUTS = ("clean_sales_csv", SALES_TABLE)
OUTPUTS = (*SALES_OUTPUTS, RENTALS_TABLE, "clean_rentals_csv", "monthly_fx_csv")
_TABLES = (SALES_TABLE, RENTALS_TABLE)

AREA_COMPARISON = """
SELECT area_name, count_if(is_sale) AS sales, avg(worth) AS average_sales_price,
    count_if(NOT is_sale) AS listings, avg(rent) AS avg_rent
FROM (
    SELECT trim(lower(area_name_en)) AS area_name, true AS is_sale,
        actual_worth AS worth, NULL AS rent
    FROM sales_data
    UNION ALL SELECT trim(lower(location)), false, NULL, rent FROM rental_data)
WHERE area_name != ''
GROUP BY area_name
"""


class MarketRefresh:
    """A refresh of the five outputs in ``output_dir``, identified by ``refresh_id``.

    Rerunning it publishes only the missing outputs; a new ``refresh_id`` replaces all five.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        output_dir: str,
        refresh_id: str,
        as_of: dt.date | None = None,
    ):
        self.spark = spark
        self.data_dir = data_dir
        self.output_dir = output_dir
        self.refresh_id = refresh_id
        self.as_of = as_of

    def run(self, only: Collection[str] = OUTPUTS) -> list[str]:
        """Publish this refresh's pending outputs and return their names."""
        writers: dict[str, Callable[[str], None]] = {
            "clean_sales_csv": self._write_clean_sales,
            SALES_TABLE: self._write_sales_table,
            RENTALS_TABLE: self._write_rentals_table,
            "clean_rentals_csv": self._write_clean_rentals,
            "monthly_fx_csv": self._write_monthly_fx,
        }
        run_no = 1 + max(self.published_by(name) or 0 for name in OUTPUTS)
        published_names = []
        for name in sorted(only, key=OUTPUTS.index):
            if self.published_by(name) is None:
                self._publish(name, writers[name], run_no)
                published_names.append(name)
            if name in _TABLES:
                register_table(self.spark, name, self._published_path(name))
        return published_names

    def published_by(self, name: str) -> int | None:
        """Return the run number that published an output in this refresh, or None if pending."""
        marker_json = filesystem.read_text(
            self.spark, f"{self.output_dir}/{name}/{RECEIPT}"
        )
        marker = json.loads(marker_json or "{}")
        return marker["run"] if marker.get("refresh_id") == self.refresh_id else None

    def report(self) -> DataFrame:
        """Read back each output and return its row count and the run that published it."""

        def summarise_output(name: str) -> DataFrame:
            path = self._published_path(name)
            df = (
                self.spark.table(name)
                if name in _TABLES
                else read_csv(self.spark, path)
            )
            return df.agg(
                F.lit(name).alias("output_name"),
                F.count("*").alias("row_count"),
                F.lit(self.published_by(name)).alias("published_by_run"),
            )

        return reduce(DataFrame.union, map(summarise_output, OUTPUTS))

    def _published_path(self, name: str) -> str:
        if self.published_by(name) is None:
            raise RuntimeError(
                f"refresh {self.refresh_id} has not published {name} yet"
            )
        return f"{self.output_dir}/{name}"

    def _publish(self, name: str, write: Callable[[str], None], run_no: int) -> None:
        with new_version(self.spark, self.output_dir, name) as staging_path:
            write(staging_path)
            marker_json = json.dumps({"refresh_id": self.refresh_id, "run": run_no})
            filesystem.write_text(self.spark, f"{staging_path}/{RECEIPT}", marker_json)

    def _write_clean_sales(self, path: str) -> None:
        valuations = self.spark.read.parquet(f"{self.data_dir}/valuations.parquet")
        write_csv(clean_sales(valuations).drop("row_id"), path, label="row_label")

    def _write_sales_table(self, path: str) -> None:
        load_clean_sales(
            self.spark, self._published_path("clean_sales_csv")
        ).write.parquet(path)

    def _write_rentals_table(self, path: str) -> None:
        listings = self.spark.read.parquet(f"{self.data_dir}/rental_listings.parquet")
        city_rentals(listings).write.parquet(path)

    def _write_clean_rentals(self, path: str) -> None:
        rentals = self.spark.read.parquet(self._published_path(RENTALS_TABLE))
        write_csv(clean_rentals(rentals).drop("row_id"), path, label="row_label")

    def _write_monthly_fx(self, path: str) -> None:
        observations = self.spark.read.parquet(
            f"{self.data_dir}/fx_observations.parquet"
        )
        rates_df = build_usd_rates(observations, as_of=self.as_of)
        write_csv(format_rate_export(with_calendar_labels(rates_df)), path)


# Job entry points that read their input tables from a data directory.


def run_saved_tables_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare sales and listings per area by querying only the saved tables in a new session."""
    output_dir = new_scratch_path(spark, "market")
    refresh = MarketRefresh(
        spark, data_dir, output_dir, REPORT_DATE.isoformat(), REPORT_DATE
    )
    refresh.run(only=[*SALES_OUTPUTS, RENTALS_TABLE])
    result_path = f"{output_dir}/area_comparison"
    query_saved_tables(spark, output_dir, AREA_COMPARISON).write.parquet(result_path)
    return spark.read.parquet(result_path)


def run_market_refresh_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop a refresh after the sales outputs, resume it in a second run and return its report."""
    output_dir = new_scratch_path(spark, "market")

    def create_refresh() -> MarketRefresh:
        return MarketRefresh(
            spark, data_dir, output_dir, REPORT_DATE.isoformat(), REPORT_DATE
        )

    create_refresh().run(only=SALES_OUTPUTS)
    resumed_refresh = create_refresh()
    resumed_refresh.run()
    return resumed_refresh.report()
