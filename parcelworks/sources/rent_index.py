"""Read the monthly rent index, delivered as one CSV file per market segment."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelworks.operators.frames import last_per_key
from parcelworks.sources.archive import alias_file_names, restore_csv_files
from parcelworks.sources.deliveries import (
    UNKNOWN_FIELDS,
    parse_deliveries,
    read_files,
    with_file_name,
)
from parcelworks.sources.outputs import set_aside
from parcelworks.sources.tables import RENT_INDEX_RECORD_SCHEMA
from parcelworks.workspace import materialize, new_scratch_path


def validate_index_lines(
    df: DataFrame, order_by: Sequence[str] = ("row_id",)
) -> tuple[DataFrame, DataFrame]:
    """Return valid index records, deduplicated by segment and month, and the rejected records.

    The segment is ``file_name`` without ``.csv``. The month comes from ``date``, but its two-digit
    year is ambiguous, so the year comes from ``year``. The last record for each key is kept.
    ``consistent`` indicates whether the annual rent equals 12 times the monthly rent.
    """
    raw_date = F.col("date")
    date = F.when(
        raw_date.rlike(r"\A\d\d?/\d\d?/\d\d\z"), F.try_to_date(raw_date, "M/d/yy")
    )
    year = F.when(F.col("year").between(1000, 9999), F.col("year"))
    month_start = F.make_date(year, F.month(date), F.lit(1))
    valid_df = df.filter(month_start.isNotNull()).select(
        F.regexp_replace("file_name", r"\.csv\z", "").alias("segment"),
        month_start.alias("month_start"),
        F.col("average_monthly_rent_aed").alias("monthly_rent_aed"),
        F.col("average_annual_rent_aed").alias("annual_rent_aed"),
        *order_by,
    )
    is_consistent = F.try_multiply("monthly_rent_aed", F.lit(12)) == F.col(
        "annual_rent_aed"
    )
    index_df = (
        last_per_key(valid_df, ["segment", "month_start"], order_by)
        .drop(*order_by)
        .withColumn("consistent", F.coalesce(is_consistent, F.lit(False)))
    )
    reason = F.when(year.isNull(), "bad_year").otherwise("bad_date")
    return index_df, df.filter(month_start.isNull()).withColumn("reason", reason)


def read_rent_index(
    spark: SparkSession, input_dir: str, aliases: DataFrame | None = None
) -> tuple[DataFrame, DataFrame]:
    """Read a directory of index files; return the validated series and the rejected records.

    Records are ordered by ``row_id`` if present, otherwise by their position in the file.
    ``aliases`` gives the original names of renamed files; see ``with_file_name``.
    """
    files_df = with_file_name(read_files(spark, input_dir), aliases).select(
        "file_name", "content"
    )
    records_df = parse_deliveries(
        files_df, f"row_id bigint, {RENT_INDEX_RECORD_SCHEMA}"
    )
    is_malformed = F.col("malformed_record").isNotNull()
    records_df = records_df.filter((F.col("record_no") > 0) | is_malformed)
    records_df = materialize(records_df.drop("has_known_column", UNKNOWN_FIELDS))
    order_by = ["row_id", "file_name", "record_no"]
    index_df, rejected_df = validate_index_lines(
        records_df.filter(~is_malformed), order_by
    )
    malformed_df = records_df.filter(is_malformed).withColumn(
        "reason", F.lit("malformed")
    )
    return index_df, rejected_df.unionByName(malformed_df)


# Jobs that run on the tables in a data directory.


def run_rent_index_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the rent index files as one validated monthly series and quarantine rejected records."""
    raw_df = spark.read.parquet(f"{data_dir}/rent_index.parquet")
    records_df, aliases = alias_file_names(raw_df)
    index_df, rejected_df = read_rent_index(
        spark, restore_csv_files(records_df), aliases
    )
    set_aside(
        rejected_df, new_scratch_path(spark, "rent-index"), "rejected_index_lines"
    )
    return index_df
