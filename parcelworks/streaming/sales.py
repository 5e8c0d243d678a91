"""Streaming jobs for valuations: cleaning, running averages and price alerts.

A stream has no first row to infer the date format from, so the rules must specify one.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from parcelworks.changes.register import is_upsert
from parcelworks.operators.frames import first_per_key, split_into_batches
from parcelworks.operators.metrics import RowCounter
from parcelworks.sales.cleaning import (
    CLEAN_SALES_SCHEMA,
    ISO_DATE_RULES,
    SalesRules,
    built_properties,
    prepare_dated_sales,
    require_date_format,
    standardise,
    with_formatted_date,
    with_unit_price,
)
from parcelworks.sales.prices import PEER_GROUP_KEYS, compute_price_benchmarks
from parcelworks.sources.archive import alias_file_names, restore_files
from parcelworks.sources.batch_tables import BatchLog, KeyedTable
from parcelworks.sources.deliveries import (
    SMALL_FILE_SETTINGS,
    UNKNOWN_FIELDS,
    split_by_validity,
    hidden_files,
    parse_deliveries,
    read_large_deliveries,
    with_file_name,
)
from parcelworks.sources.outputs import set_aside
from parcelworks.sources.publishing import find_current_path
from parcelworks.sources.tables import SCHEMAS, VALUATION_RECORD_SCHEMA
from parcelworks.streaming.job import (
    REPLAY_BATCHES,
    AggregateTable,
    StreamJob,
    stream_files,
)
from parcelworks.workspace import materialize, new_scratch_path, stored, unless_set

logger = logging.getLogger(__name__)

_HIDDEN_FILES = "hidden_files"

# Number of salt buckets per peer group. Even if one group holds a third of a full batch, each
# task receives under 200 MB.
ALERT_SALTS = 32


class ValuationFileIngestion(StreamJob):
    """Ingests and cleans valuation CSV files from ``stream_files``, deduplicating by file name.

    The first file with each name is kept, ordered by ``file_id``, modification time and path. If it
    arrives in a later batch than a duplicate, the duplicate is retracted, so the result does not
    depend on batch boundaries. For ``aliases``, see ``with_file_name``.

    File streams skip files whose names begin with ``_`` or ``.``. Pass the source directory as
    ``inbox`` to scan for them at every start and batch, and report them in ``unread_files``.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        rules: SalesRules = ISO_DATE_RULES,
        aliases: DataFrame | None = None,
        inbox: str | None = None,
    ):
        super().__init__(spark, folder)
        self._rules = require_date_format(rules)
        self._aliases = aliases
        self._inbox = inbox
        source_file_ddl = "file_id bigint, file_path string"
        self.accepted_files = KeyedTable(
            spark,
            f"{folder}/files",
            f"file_name string, {source_file_ddl}, modified_at timestamp, is_large boolean, batch_id bigint",
            key=["file_name"],
            version=["batch_id"],
        )
        self.malformed_records = BatchLog(
            spark,
            f"{folder}/malformed_records",
            f"{source_file_ddl}, record_no bigint, malformed_record string",
        )
        self._unread = BatchLog(
            spark, f"{folder}/unread_files", "file_path string, reason string"
        )
        self._withdrawn = BatchLog(
            spark, f"{folder}/withdrawn_files", "file_path string"
        )
        self._sales = BatchLog(
            spark,
            f"{folder}/sales",
            f"file_name string, record_no bigint, {CLEAN_SALES_SCHEMA}, file_path string",
        )

    def _accept(self, files: DataFrame, batch_id: int) -> DataFrame:
        """Upsert and return the batch's files that rank first for their file name so far."""
        metadata_cols = {
            "is_large": F.col("content").isNull(),
            "batch_id": F.lit(batch_id).cast("long"),
        }
        incoming = materialize(
            with_file_name(
                files.withColumns(metadata_cols).drop("content"), self._aliases
            )
        )
        existing = self.accepted_files.lookup(
            incoming.select("file_name"), upto=batch_id - 1
        )
        candidates = incoming.unionByName(existing).withColumn(
            "no_id", F.col("file_id").isNull()
        )
        deduplicated = first_per_key(
            candidates, ["file_name"], ["no_id", "file_id", "modified_at", "file_path"]
        )
        accepted = materialize(
            deduplicated.filter(F.col("batch_id") == batch_id).select(existing.columns)
        )
        superseded = existing.join(accepted, "file_name", "left_semi").select(
            "file_path"
        )
        if not superseded.isEmpty():
            self._withdrawn.append(batch_id, superseded)
        self.accepted_files.upsert(batch_id, accepted)
        return accepted

    def _parse(self, files: DataFrame, accepted: DataFrame) -> DataFrame:
        # Without the hint, Spark may broadcast the file contents and parse them all in one task.
        file_names = accepted.select("file_path", "file_name").hint("shuffle_hash")
        records = parse_deliveries(
            files.drop("modified_at").join(file_names, "file_path"),
            VALUATION_RECORD_SCHEMA,
        )
        # Safe to collect: this is a subset of the batch's file list, which the driver already holds.
        large_paths = [
            row.file_path for row in accepted.filter(F.col("is_large")).collect()
        ]
        if large_paths:
            large_file_records = read_large_deliveries(
                files.sparkSession, large_paths, VALUATION_RECORD_SCHEMA
            )
            records = records.unionByName(
                large_file_records.join(file_names, "file_path")
            )
        return records.drop(UNKNOWN_FIELDS)

    def _note_hidden_files(self) -> None:
        if self._inbox:
            set_aside(hidden_files(self.spark, self._inbox), self.folder, _HIDDEN_FILES)

    def _take(self, files: DataFrame, batch_id: int) -> None:
        accepted = self._accept(files, batch_id)
        parsed = RowCounter(self._parse(files, accepted), ~F.col("has_known_column"))
        records, malformed, unread = split_by_validity(materialize(parsed.rows))
        if parsed.counts()[1]:
            self._unread.append(batch_id, unread)
            logger.warning(
                "files without a known column are listed in %s", self._unread.path
            )
        self._note_hidden_files()
        sales = with_formatted_date(
            standardise(built_properties(records, self._rules), self._rules)
        )
        self.malformed_records.append(batch_id, malformed)
        self._sales.append(batch_id, sales.to(StructType.fromDDL(self._sales.schema)))

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        self._note_hidden_files()
        return stream.writeStream.foreachBatch(self._take)

    def catch_up(self, stream: DataFrame) -> None:
        with unless_set(self.spark, SMALL_FILE_SETTINGS):
            super().catch_up(stream)

    def unread_files(self) -> DataFrame:
        """Return one ``file_path, reason`` row per file that is hidden or has no known column."""
        unread = self._unread.read()
        hidden_files_path = find_current_path(self.spark, self.folder, _HIDDEN_FILES)
        return (
            unread.union(self.spark.read.parquet(hidden_files_path))
            if hidden_files_path
            else unread
        )

    def read(self) -> DataFrame:
        sales = self._sales.read().join(
            self._withdrawn.read(), "file_path", "left_anti"
        )
        return sales.drop("file_path")


class LiveAreaPrices(StreamJob):
    """Maintains a running sales count and average price per year and area."""

    def __init__(
        self, spark: SparkSession, folder: str, rules: SalesRules = ISO_DATE_RULES
    ):
        super().__init__(spark, folder)
        self._rules = require_date_format(rules)
        self._summary = AggregateTable(
            spark,
            f"{folder}/area_prices",
            "year int, area_name_en string, sales bigint, average_sales_price double",
            key=["year", "area_name_en"],
        )

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        grouped_sales = prepare_dated_sales(stream, self._rules).groupBy(
            "year", "area_name_en"
        )
        return self._summary.follow(
            grouped_sales.agg(
                F.count("*").alias("sales"),
                F.avg("actual_worth").alias("average_sales_price"),
            )
        )

    def read(self) -> DataFrame:
        return self._summary.read()


def with_benchmarks(changes: DataFrame, benchmarks: DataFrame) -> DataFrame:
    """Add the peer group's benchmark with a salted join, since streams lack skew join handling.

    Spark estimates the replicated benchmarks from their original file size, and would collect them
    on the driver for a broadcast. A sort-merge join keeps them on the executors and can spill.
    """
    replicated = benchmarks.withColumn(
        "salt", F.explode(F.sequence(F.lit(0), F.lit(ALERT_SALTS - 1)))
    )
    salted = changes.withColumn("salt", F.pmod(F.hash("change_id"), ALERT_SALTS))
    return salted.join(replicated.hint("merge"), [*PEER_GROUP_KEYS, "salt"]).drop(
        "salt"
    )


class PriceAlerts(StreamJob):
    """Appends one alert per valuation change whose price-to-benchmark ratio is outside ``band``.

    ``benchmarks`` is the output of ``sales.prices.compute_price_benchmarks``. Every micro-batch
    reads it, so it should be a materialized table.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        benchmarks: DataFrame,
        band: tuple[float, float] = (0.7, 1.3),
        rules: SalesRules = ISO_DATE_RULES,
    ):
        super().__init__(spark, folder)
        self._benchmarks = benchmarks
        self._band = band
        self._rules = require_date_format(rules)

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        price_ratio = F.try_divide("worth_per_sqft", "benchmark").alias("price_ratio")
        priced_sales = with_unit_price(
            prepare_dated_sales(stream.filter(is_upsert()), self._rules)
        )
        alerts = (
            with_benchmarks(priced_sales, self._benchmarks)
            .select(
                "change_id",
                "procedure_number",
                "worth_per_sqft",
                "benchmark",
                price_ratio,
            )
            .filter(~F.col("price_ratio").between(*self._band))
        )
        # Deduplicate last so that the state store only holds changes that raised an alert.
        unique_alerts = alerts.dropDuplicates(["change_id"])
        return unique_alerts.writeStream.format("parquet").option(
            "path", f"{self.folder}/alerts"
        )

    def read(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/alerts")


# Entry points that run the jobs on the tables in a data directory.


def run_stream_valuation_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally ingest valuation files into clean sales, deduplicating by file name."""
    valuation_files = spark.read.parquet(f"{data_dir}/valuation_files.parquet")
    archive, aliases = alias_file_names(valuation_files)
    folder = new_scratch_path(spark, "file-intake")
    inbox = f"{folder}/inbox"
    job = ValuationFileIngestion(spark, folder, aliases=aliases, inbox=inbox)
    for batch_df in split_into_batches(archive, "file_id", REPLAY_BATCHES):
        restore_files(batch_df, ["file_id", "file_name"], inbox)
        job.catch_up(stream_files(spark, inbox))
    return job.read()


def run_stream_avg_price_by_year_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the running average sale price by year and area from a stream of valuations."""
    valuations = spark.read.parquet(f"{data_dir}/valuations.parquet")
    job = LiveAreaPrices(spark, new_scratch_path(spark, "area-prices"))
    return job.replay(valuations, SCHEMAS["valuations"], "row_id", REPLAY_BATCHES)


def run_stream_price_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one alert per incoming valuation priced more than 30% from the export's benchmark."""
    valuations = spark.read.parquet(f"{data_dir}/valuations.parquet")
    changes = spark.read.parquet(f"{data_dir}/valuation_changes.parquet")
    benchmarks = stored(compute_price_benchmarks(prepare_dated_sales(valuations)))
    job = PriceAlerts(spark, new_scratch_path(spark, "price-alerts"), benchmarks)
    return job.replay(
        changes, SCHEMAS["valuation_changes"], "change_id", REPLAY_BATCHES
    )
