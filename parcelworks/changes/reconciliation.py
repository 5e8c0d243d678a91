"""Reconcile two versions of the valuation export.

Procedure numbers can be duplicated or null, so records are compared in full rather than by key.
"""

from pyspark.sql import DataFrame, SparkSession

from parcelworks.changes.register import run_valuation_upsert
from parcelworks.operators.differences import table_diff
from parcelworks.workspace import stored

# Row position and lineage metadata, plus the free-text column that the change feed lacks.
DIFF_EXCLUDED_COLUMNS = ("row_id", "last_change_id", "remarks")


def diff_exports(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return added and removed records; an update appears as both. See ``table_diff``.

    Most changes affect recent procedures, so the diff is pruned by ``procedure_number`` range.
    """
    return table_diff(
        old_df.drop(*DIFF_EXCLUDED_COLUMNS),
        new_df.drop(*DIFF_EXCLUDED_COLUMNS),
        ["procedure_number"],
    )


# Job entry points that read tables from a data directory.


def run_valuation_export_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return records whose occurrence counts differ between the export and the current register."""
    valuations = spark.read.parquet(f"{data_dir}/valuations.parquet")
    return diff_exports(valuations, stored(run_valuation_upsert(spark, data_dir)))
