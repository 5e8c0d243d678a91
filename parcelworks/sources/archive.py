"""Restore archived inputs to the directory layout that the jobs read."""

import os
import uuid
from collections.abc import Iterator, Sequence
from itertools import groupby
from urllib.parse import quote

from pyspark import TaskContext
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from parcelworks.sources import filesystem
from parcelworks.sources.deliveries import (
    HIVE_DEFAULT_PARTITION,
    read_deliveries,
    split_fields,
    split_records,
)
from parcelworks.sources.outputs import WRITE_OPTIONS, set_aside
from parcelworks.sources.tables import LISTING_RECORD_SCHEMA, VALUATION_RECORD_SCHEMA
from parcelworks.workspace import new_scratch_path

# Expected record schema for each archive table of delivered files.
DELIVERY_SCHEMAS = {
    "valuation_files": VALUATION_RECORD_SCHEMA,
    "listing_files": LISTING_RECORD_SCHEMA,
}


def alias_file_names(archive: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Replace each ``file_name``, which may be too long for a path, with its SHA-256 hash.

    Also returns a lookup table from ``alias`` to ``file_name`` for recovering the original names.
    """
    alias = F.sha2("file_name", 256)
    aliases = archive.select("file_name").distinct().withColumn("alias", alias)
    return archive.withColumn("file_name", alias), aliases


def _write_to_mount(files: DataFrame, partition_cols: Sequence[str], root: str) -> None:
    """Write each row's ``content`` using the same directory layout as ``partitionBy(...).text``.

    On a mounted disk, Spark's writer spawns a ``chmod`` process for every directory, file and
    checksum unless Hadoop's native library is installed, and the driver then moves the directories
    sequentially. Here each task commits its own files by atomic rename, and a retried task
    overwrites them.
    """
    write_id = uuid.uuid4().hex

    def write_partition(rows: Iterator[Row]) -> None:
        context = TaskContext.get()
        file_name = f"part-{context.partitionId():05d}-{write_id}.txt"
        for values, partition_rows in groupby(rows, lambda row: row[:-1]):
            escaped = (
                quote(value or HIVE_DEFAULT_PARTITION, safe="+") for value in values
            )
            partition_dir = os.path.join(
                root, *map("=".join, zip(partition_cols, escaped))
            )
            os.makedirs(partition_dir, exist_ok=True)
            with open(
                f"{partition_dir}/.{file_name}.{context.taskAttemptId()}", "wb"
            ) as tmp_file:
                tmp_file.writelines(row[-1] + b"\n" for row in partition_rows)
            os.replace(tmp_file.name, f"{partition_dir}/{file_name}")

    os.makedirs(root, exist_ok=True)
    binary_files = files.withColumn("content", F.col("content").cast("binary"))
    binary_files.sortWithinPartitions(*partition_cols).foreachPartition(write_partition)


def restore_files(
    archive: DataFrame,
    partition_cols: Sequence[str] = ("file_id",),
    output_dir: str | None = None,
) -> str:
    """Write each row's ``content`` as a file under Hive-style ``<column>=<value>`` partitions.

    ``partition_cols`` must uniquely identify a row. Appends the files to ``output_dir`` and
    returns that path, which defaults to a new scratch path in the shared working directory.
    """
    spark = archive.sparkSession
    files = archive.select(
        *(
            F.url_encode(F.col(name).cast("string")).alias(name)
            for name in partition_cols
        ),
        F.coalesce("content", F.lit("")).alias("content"),
    )
    # Write cost scales with file count rather than size, so repartition even a small archive.
    parallelism = spark.sparkContext.defaultParallelism
    if files.rdd.getNumPartitions() < parallelism:
        files = files.repartition(parallelism, *partition_cols)
    output_dir = output_dir or new_scratch_path(spark, "restored")
    if root := filesystem.mounted_path(spark, output_dir):
        _write_to_mount(files, partition_cols, root)
    else:
        files.write.mode("append").partitionBy(*partition_cols).text(output_dir)
    return output_dir


def restore_csv_files(records: DataFrame) -> str:
    """Write one CSV file with a header per ``file_name`` and return the new output directory."""
    output_dir = new_scratch_path(records.sparkSession, "restored")
    by_file = records.withColumn("file_name", F.url_encode("file_name")).repartition(
        "file_name"
    )
    by_file.write.partitionBy("file_name").options(**WRITE_OPTIONS).csv(output_dir)
    return output_dir


# Delivery audits: schema drift and malformed records.


def audit_deliveries(files: DataFrame, schema_ddl: str) -> DataFrame:
    """Audit each file's ``content`` against the expected schema, keeping its other columns.

    Reading by header name silently fills dropped or renamed columns with nulls. The audit reports
    those columns and counts the records with too many or too few fields.
    """
    expected = F.lit([name.lower() for name in StructType.fromDDL(schema_ddl).names])
    header = F.coalesce(split_fields(F.lower(F.get("lines", 0))), F.array())
    body = F.slice("lines", 2, F.size("lines"))
    size_diffs = F.transform(
        body, lambda record: F.size(split_fields(record)) - F.size("header")
    )
    return (
        files.withColumn("lines", split_records(F.coalesce("content", F.lit(""))))
        .withColumn("header", header)
        .withColumn("surplus", size_diffs)
        .select(
            *files.drop("content").columns,
            F.size("surplus").alias("records"),
            F.size(F.filter("surplus", lambda diff: diff > 0)).alias(
                "malformed_records"
            ),
            F.size(F.filter("surplus", lambda diff: diff < 0)).alias("short_records"),
            F.concat_ws(",", F.sort_array(F.array_except(expected, "header"))).alias(
                "absent"
            ),
            F.concat_ws(",", F.sort_array(F.array_except("header", expected))).alias(
                "unknown"
            ),
        )
    )


# Job entry points that read their input tables from a data directory.


def _scan_archive(archive: DataFrame, schema_ddl: str) -> DataFrame:
    spark = archive.sparkSession
    records, malformed, _ = read_deliveries(spark, restore_files(archive), schema_ddl)
    set_aside(malformed, new_scratch_path(spark, "deliveries"), "malformed_records")
    return records.drop("file_path")


def run_valuation_csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read typed records from all valuation files, quarantining malformed records."""
    valuation_files = spark.read.parquet(f"{data_dir}/valuation_files.parquet")
    return _scan_archive(valuation_files, VALUATION_RECORD_SCHEMA)


def run_listing_csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read typed records from all listing files, quarantining malformed records."""
    listing_files = spark.read.parquet(f"{data_dir}/listing_files.parquet")
    return _scan_archive(listing_files, LISTING_RECORD_SCHEMA)


def run_delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report record counts and missing or unexpected columns for each delivered file."""

    def audit_feed(table: str, schema_ddl: str) -> DataFrame:
        files = spark.read.parquet(f"{data_dir}/{table}.parquet").withColumn(
            "feed", F.lit(table)
        )
        return audit_deliveries(
            files.select("feed", "file_id", "file_name", "content"), schema_ddl
        )

    return audit_feed("valuation_files", VALUATION_RECORD_SCHEMA).union(
        audit_feed("listing_files", LISTING_RECORD_SCHEMA)
    )
