"""Preserve fields that appear in only some delivered files, such as a sender's branch code.

They are saved with each record in one ``VARIANT`` column, so the table schema stays stable when
senders add fields, and no field has to be declared in advance. Query a field in SQL with
``extra_fields:branch_code::string``, or ``extra_field(extra_fields, 'Ref no.')`` for arbitrary names.
"""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelworks.sources.archive import DELIVERY_SCHEMAS, restore_files
from parcelworks.sources.deliveries import (
    DELIVERY_ORDER,
    UNKNOWN_FIELDS,
    quarantine,
    read_deliveries,
)
from parcelworks.sources.outputs import replace_table
from parcelworks.workspace import new_scratch_path

EXTRA_FIELDS = "extra_fields"

_EXTRA_FIELD_FUNCTION_SQL = """
CREATE OR REPLACE TEMPORARY FUNCTION extra_field(fields VARIANT, name STRING) RETURNS STRING
RETURN try_element_at(CAST(fields AS MAP<STRING, STRING>), lower(name))
"""


def save_with_extra_fields(
    spark: SparkSession,
    input_dir: str,
    schema_ddl: str,
    table_name: str,
    output_dir: str,
) -> DataFrame:
    """Overwrite ``table_name`` with the well-formed records in ``input_dir`` and return the table.

    The table has the lineage columns, the columns in ``schema_ddl``, and ``extra_fields``: an object
    that maps every other lowercased header name to its raw text, or to null if the value is
    missing. Malformed records and unread files are quarantined.
    """
    deliveries = read_deliveries(spark, input_dir, schema_ddl, keep_unknown=True)
    quarantine(deliveries, input_dir, output_dir, table_name)
    records_df = deliveries.records.withColumn(
        EXTRA_FIELDS, F.to_variant_object(UNKNOWN_FIELDS)
    )
    return replace_table(records_df.drop(UNKNOWN_FIELDS), table_name, output_dir)


def register_extra_field(spark: SparkSession) -> None:
    """Register the temporary SQL function ``extra_field``, which returns null for a missing field."""
    spark.sql(_EXTRA_FIELD_FUNCTION_SQL)


def explode_extra_fields(records_df: DataFrame) -> DataFrame:
    """Explode each record into ``field_name, field_value`` rows, or one null pair if it has none."""
    fields = F.explode_outer(F.col(EXTRA_FIELDS).cast("map<string, string>"))
    return records_df.select(*DELIVERY_ORDER, fields.alias("field_name", "field_value"))


def summarize_extra_field_usage(records_df: DataFrame) -> DataFrame:
    """Report each extra field's counts and file ID range, to find those worth promoting to columns."""
    fields_df = explode_extra_fields(records_df).filter(F.col("field_name").isNotNull())
    per_file_df = fields_df.groupBy("field_name", "file_id", "file_path").agg(
        F.count("*").alias("records"), F.count("field_value").alias("filled")
    )
    return per_file_df.groupBy("field_name").agg(
        F.count("*").alias("files"),
        F.sum("records").alias("records"),
        F.sum("filled").alias("filled"),
        F.min("file_id").alias("first_file_id"),
        F.max("file_id").alias("last_file_id"),
    )


# Jobs that run on the tables in a data directory.


def _save_source_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    scratch_dir = new_scratch_path(spark, "deliveries")
    tables = {}
    for source, schema_ddl in DELIVERY_SCHEMAS.items():
        input_dir = restore_files(spark.read.parquet(f"{data_dir}/{source}.parquet"))
        tables[source] = save_with_extra_fields(
            spark, input_dir, schema_ddl, f"records_of_{source}", scratch_dir
        )
    return tables


def run_delivery_extra_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the extra fields of every delivered record, read from the saved tables."""
    source_dfs = (
        explode_extra_fields(records_df)
        .select(F.lit(source).alias("source"), "*")
        .drop("file_path")
        for source, records_df in _save_source_tables(spark, data_dir).items()
    )
    return reduce(DataFrame.union, source_dfs)


def run_extra_field_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the file count, record count and file ID range of each extra field, by source."""
    source_dfs = (
        summarize_extra_field_usage(records_df).select(
            F.lit(source).alias("source"), "*"
        )
        for source, records_df in _save_source_tables(spark, data_dir).items()
    )
    return reduce(DataFrame.union, source_dfs)
