"""Write job outputs: CSV files, directories that are replaced on rerun, and catalog tables."""

import csv
import io
import logging
import re
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import DataType, NumericType, StructType

from parcelworks.functions import (
    as_column,
    missing_to_null,
    columns_except,
    parse_number,
    quoted,
)
from parcelworks.operators.metrics import RowCounter
from parcelworks.sources import filesystem
from parcelworks.sources.publishing import new_version
from parcelworks.workspace import new_scratch_path, unless_set

logger = logging.getLogger(__name__)

# Default names that Spark and pandas give a first column with an empty header.
UNNAMED_LABEL_COLUMNS = ("_c0", "Unnamed: 0")

# Standard CSV: escape quotes by doubling them instead of with backslashes, and keep whitespace.
WRITE_OPTIONS = {
    "header": True,
    "escape": '"',
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Limit part file size, because each file is read back by a single task.
PART_RECORDS = 1_000_000

_SPLIT_COLUMN = "_side"
_SPLIT_WRITE_SETTINGS = {
    # Once a task has this many files open, Spark sorts its remaining rows by output partition.
    "spark.sql.maxConcurrentOutputFileWriters": "3",
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}


# Published CSV directories, whose part files all have the same header.


def cast_field(text: Column, data_type: DataType) -> Column:
    """Cast a CSV field to its declared type; unparseable values become null."""
    if isinstance(data_type, NumericType):
        return parse_number(text, data_type)
    return text.try_cast(data_type)


def read_csv(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """Read CSV part files with headers, one task per file, converting missing-value tokens to null.

    ``schema`` is a DDL string matched to the header by name, ignoring case and order. Undeclared
    columns remain strings. Use ``deliveries.read_deliveries`` for external files.
    """
    fields = StructType.fromDDL(schema) if schema else []
    types = {field.name.lower(): field.dataType for field in fields}
    raw_df = spark.read.csv(path, header=True, escape='"', multiLine=True)

    def parse_column(name: str) -> Column:
        text = missing_to_null(name)
        return cast_field(text, types[name.lower()]) if name.lower() in types else text

    return raw_df.select(*(parse_column(name).alias(name) for name in raw_df.columns))


def _move_label_first(df: DataFrame, label: str | None) -> DataFrame:
    if label is None:
        return df
    return df.select(
        as_column(label).alias(""), *map(quoted, columns_except(df, [label]))
    )


def write_csv(df: DataFrame, path: str, *, label: str | None = None) -> None:
    """Write a new CSV directory with headers; the ``label`` column goes first and is unnamed."""
    _move_label_first(df, label).write.options(
        **WRITE_OPTIONS, maxRecordsPerFile=PART_RECORDS
    ).csv(path)


def write_single_csv(df: DataFrame, path: str, *, label: str | None = None) -> None:
    """Write or overwrite a single CSV file, preserving the row order of ``df``.

    Part files are written in parallel and then concatenated serially, which takes time
    proportional to the output size. Use this only if the consumer cannot read a directory.
    """
    spark = df.sparkSession
    df = _move_label_first(df, label)
    tmp_dir = new_scratch_path(spark, "parts")
    header = io.StringIO()
    df.write.options(**WRITE_OPTIONS).csv(tmp_dir, header=False)
    csv.writer(header, lineterminator="\n").writerow(df.columns)
    file_names = filesystem.list_names(spark, tmp_dir)
    parts = filter(
        None, (re.fullmatch(r"part-(\d+)-.*-c(\d+)\.csv", name) for name in file_names)
    )
    sorted_parts = sorted(parts, key=lambda part: (int(part[1]), int(part[2])))
    filesystem.concatenate(
        spark, header.getvalue(), (f"{tmp_dir}/{p[0]}" for p in sorted_parts), path
    )


# Named job outputs. Each is replaced only after its new version is complete; see ``publishing``.


def replace_csv(
    df: DataFrame, output_dir: str, name: str, *, label: str | None = None
) -> str:
    """Create or replace the CSV directory ``<output_dir>/<name>`` and return its path."""
    with new_version(df.sparkSession, output_dir, name) as staging_path:
        write_csv(df, staging_path, label=label)
    return f"{output_dir}/{name}"


def replace_parquet(
    df: DataFrame, output_dir: str, name: str, *partition_by: str
) -> str:
    """Create or fully replace the Parquet directory ``<output_dir>/<name>`` and return its path."""
    with new_version(df.sparkSession, output_dir, name) as staging_path:
        df.write.parquet(staging_path, partitionBy=list(partition_by))
    return f"{output_dir}/{name}"


def write_split_by_condition(
    df: DataFrame, condition: Column, true_path: str, false_path: str
) -> None:
    """Write rows matching ``condition`` and all others to two new Parquet directories in one pass.

    Both paths must be on the same file system, as ``new_version`` paths for one output directory are.
    """
    spark = df.sparkSession
    tmp_dir = f"{true_path}-{uuid.uuid4().hex}"
    try:
        with unless_set(spark, _SPLIT_WRITE_SETTINGS):
            df.withColumn(_SPLIT_COLUMN, condition.eqNullSafe(True)).write.parquet(
                tmp_dir, partitionBy=_SPLIT_COLUMN
            )
        for value, path in (("true", true_path), ("false", false_path)):
            if filesystem.exists(
                spark, partition_path := f"{tmp_dir}/{_SPLIT_COLUMN}={value}"
            ):
                filesystem.rename(spark, partition_path, path)
                filesystem.write_text(spark, f"{path}/_SUCCESS", "")
            else:
                df.limit(0).write.parquet(path)
    finally:
        filesystem.remove(spark, tmp_dir)


def set_aside(rows: DataFrame, output_dir: str, name: str) -> int:
    """Quarantine rejected rows as a Parquet output and return their count, warning if nonzero."""
    counter = RowCounter(rows)
    path = replace_parquet(counter.rows, output_dir, name)
    (count,) = counter.counts()
    if count:
        logger.warning("%d %s set aside in %s", count, name.replace("_", " "), path)
    return count


# Catalog tables.


def unregister_table(spark: SparkSession, name: str) -> None:
    """Remove a table, and any temporary view shadowing it, from the catalog if it exists.

    The data files are retained. To remove them too, use ``saved_tables.SavedTables.drop``.
    """
    spark.catalog.dropTempView(name)
    spark.sql("DROP TABLE IF EXISTS IDENTIFIER(?)", args=[name])


def register_table(
    spark: SparkSession, name: str, path: str, schema: StructType | None = None
) -> DataFrame:
    """Register the Parquet files in ``path`` as table ``name``, replacing any existing entry."""
    unregister_table(spark, name)
    # The catalog would resolve a relative path against the warehouse directory.
    location = filesystem.qualify_path(spark, path)
    return spark.catalog.createTable(
        name, path=location, source="parquet", schema=schema
    )


def replace_table(df: DataFrame, name: str, output_dir: str) -> DataFrame:
    """Save ``df`` as table ``name`` at ``<output_dir>/<name>`` and return the table.

    ``df`` may read from the table being replaced, which is left unchanged if the write fails.
    """
    path = replace_parquet(df, output_dir, name)
    return register_table(df.sparkSession, name, path, df.schema)
