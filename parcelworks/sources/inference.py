"""Load CSV files without a declared schema, inferring column types from a full scan.

Each value is an integer, a floating-point number, a date or a string. A single aggregation counts
the values of each type per column, and the counts determine the column type. Counts are additive,
so the result is independent of partitioning, and a single ``12.5`` in the last file is not missed.
"""

from dataclasses import dataclass
from fractions import Fraction
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelworks.functions import as_column, parse_date, quoted
from parcelworks.operators.frames import create_small_dataframe
from parcelworks.sources.archive import DELIVERY_SCHEMAS, restore_files
from parcelworks.sources.deliveries import (
    DELIVERY_ORDER,
    SMALL_FILE_SETTINGS,
    UNKNOWN_FIELDS,
    split_by_validity,
    quarantine,
    scan_deliveries,
)
from parcelworks.sources.outputs import replace_table, set_aside
from parcelworks.workspace import run_concurrently, new_scratch_path, unless_set

# Exceeding this limit suggests that data rows are being parsed as headers.
MAX_COLUMNS = 10_000
# Materialized records are compact but expensive to process, and their part files vary in size.
_EVEN_SPLIT_SETTINGS = SMALL_FILE_SETTINGS | {
    "spark.sql.files.maxPartitionBytes": "16m"
}

_INTEGER_PATTERN = r"\A[+-]?\d++\z"
_NUMBER_PATTERN = r"\A[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\z"

_COLUMN_SUMMARY_SCHEMA = (
    "column_name string, filled bigint, column_type string, strict_type string, misfits bigint, "
    "max_number double, max_date date"
)


def try_parse_as(text: Column, data_type: str) -> Column:
    """Parse a full, untrimmed string as ``bigint``, ``double``, ``date`` or ``string``, else null.

    A bigint is ASCII digits with an optional sign and must fit in 64 bits. A double may also have
    a decimal point and an exponent. A date must be a valid ``yyyy-MM-dd`` calendar date.
    """
    match data_type:
        case "bigint":
            return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast(data_type))
        case "double":
            return F.when(text.rlike(_NUMBER_PATTERN), text.try_cast(data_type))
        case "date":
            return parse_date(text)
    return text


@dataclass(frozen=True)
class ColumnTypeStats:
    """A column's non-null count and the number of values that parse as each type."""

    name: str
    filled: int
    bigint: int
    double: int
    date: int

    def type_at(self, share: float) -> str:
        """Return the narrowest type matching at least ``share`` of the values, else ``string``.

        A numeric column is ``bigint`` only if all its numbers are, so no number is lost.
        """
        min_matches = max(Fraction(str(share)) * self.filled, 1)
        if self.double >= min_matches:
            return "bigint" if self.bigint == self.double else "double"
        return "date" if self.date >= min_matches else "string"

    def misfits(self, data_type: str) -> int:
        """Count the values that would become null when cast to ``data_type``."""
        return 0 if data_type == "string" else self.filled - getattr(self, data_type)


def collect_type_stats(scanned_df: DataFrame) -> list[ColumnTypeStats]:
    """Collect per-column type counts from the output of ``scan_deliveries`` in a single pass.

    Malformed records are excluded. Columns are ordered by their earliest position in any header.
    """
    cells_df = scanned_df.filter(F.col("malformed_record").isNull()).select(
        "record_no", F.posexplode(UNKNOWN_FIELDS).alias("place", "name", "text")
    )
    value = F.when(F.col("record_no") > 0, F.col("text"))
    # Numbers and dates start with a sign, a point or a digit; skip the regexes for other values.
    candidate = F.when((value >= "+") & (value < ":"), value)
    cells_df = cells_df.withColumns({"value": value, "figure": candidate})
    counts = (
        F.count(try_parse_as(F.col("figure"), t)) for t in ("bigint", "double", "date")
    )
    stats_df = cells_df.groupBy("name").agg(
        F.count("value"), *counts, F.min("place").alias("place")
    )
    stats_rows = stats_df.orderBy("place", "name").drop("place").take(MAX_COLUMNS + 1)
    if len(stats_rows) > MAX_COLUMNS:
        raise ValueError(
            f"the headers have over {MAX_COLUMNS} names; do some files lack one?"
        )
    return [ColumnTypeStats(*row) for row in stats_rows]


def with_inferred_columns(spark: SparkSession, path: str, schema: str) -> str:
    """Extend the DDL ``schema`` with the files' undeclared columns, typed to match every value.

    A job that uses the resulting schema passes those columns through. Inference costs one extra
    scan of the files. An unnamed first column is a previously written row index and is excluded.
    """
    stats = collect_type_stats(scan_deliveries(spark, path, schema, keep_unknown=True))
    if conflicts := sorted(
        {column.name for column in stats}.intersection(DELIVERY_ORDER)
    ):
        raise ValueError(
            f"the names {', '.join(conflicts)} are needed for the records' origin"
        )
    inferred_fields = (
        f"{quoted(c.name)} {c.type_at(1)}" for c in stats if c.name != "row_label"
    )
    return ", ".join([schema, *inferred_fields])


def cast_records(df: DataFrame, types: dict[str, str]) -> DataFrame:
    """Expand each record's field map into typed columns and append an origin struct for lineage."""
    origin_col = "origin"
    while origin_col in types:
        origin_col += "_"
    fields = F.col(UNKNOWN_FIELDS)
    columns = (try_parse_as(fields[name], t).alias(name) for name, t in types.items())
    return df.select(*columns, F.struct(*DELIVERY_ORDER).alias(origin_col))


def find_type_mismatches(df: DataFrame, types: dict[str, str]) -> DataFrame:
    """Return each value that does not match its column's type, with its file, record and column."""
    name, value = F.col("column_name"), F.col("value")
    is_mismatch = F.lit(False)
    for data_type in sorted(set(types.values()) - {"string"}):
        has_type = name.isin([column for column in types if types[column] == data_type])
        is_mismatch |= has_type & try_parse_as(value, data_type).isNull()
    cells_df = df.select(
        *DELIVERY_ORDER, F.explode(UNKNOWN_FIELDS).alias("column_name", "value")
    )
    return cells_df.filter(value.isNotNull() & is_mismatch)


@dataclass(frozen=True)
class InferredTable:
    """A saved ``table``, its inferred ``types`` and the statistics used to infer them."""

    table: DataFrame
    types: dict[str, str]
    evidence: list[ColumnTypeStats]

    def describe(self) -> DataFrame:
        """Return each column's counts, inferred type, strict type (fits all values) and maximum."""
        typed_cols = [
            name for name, data_type in self.types.items() if data_type != "string"
        ]
        _, *maxima = self.table.agg(
            F.count("*"), *map(F.max, map(as_column, typed_cols))
        ).first()
        max_by_column = dict(zip(typed_cols, maxima))
        rows = []
        for column in self.evidence:
            data_type, max_value = self.types[column.name], max_by_column.get(
                column.name
            )
            max_number = float(max_value) if data_type in ("bigint", "double") else None
            max_date = max_value if data_type == "date" else None
            type_summary = data_type, column.type_at(1), column.misfits(data_type)
            rows.append(
                (column.name, column.filled, *type_summary, max_number, max_date)
            )
        return create_small_dataframe(
            self.table.sparkSession, _COLUMN_SUMMARY_SCHEMA, rows
        )


def load_csv_table(
    spark: SparkSession, input_dir: str, name: str, output_dir: str, share: float = 1.0
) -> InferredTable:
    """Overwrite table ``name`` from a CSV file or directory, parsing each file by its own header.

    The table has a column for each lowercased header name, plus an ``origin`` struct with the
    source file and record number. A column gets a numeric or date type if at least ``share`` of
    its values match; the rest become null and are listed in ``misfit_values_of_<name>``. Records
    with too many fields go to ``malformed_<name>``. Files are read once, regardless of size.
    """
    if not 0 < share <= 1:
        raise ValueError("the share of fitting values must be above 0 and at most 1")
    scanned_df = scan_deliveries(spark, input_dir, "", keep_unknown=True)
    with unless_set(spark, _EVEN_SPLIT_SETTINGS):
        stats = collect_type_stats(scanned_df)
        deliveries = split_by_validity(scanned_df)
        types = {column.name: column.type_at(share) for column in stats}
        lossy_types = {c.name: types[c.name] for c in stats if c.misfits(types[c.name])}
        mismatches_df = find_type_mismatches(deliveries.records, lossy_types)
        run_concurrently(
            partial(quarantine, deliveries, input_dir, output_dir, name),
            partial(set_aside, mismatches_df, output_dir, f"misfit_values_of_{name}"),
        )
        table_df = replace_table(
            cast_records(deliveries.records, types), name, output_dir
        )
    return InferredTable(table_df, types, stats)


# Jobs that run on the tables in a data directory.


def run_undeclared_csv_to_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the columns of both delivery feeds, inferring types with a 90% match threshold."""
    output_dir = new_scratch_path(spark, "inferred")

    def profile_source(source: str) -> DataFrame:
        input_dir = restore_files(spark.read.parquet(f"{data_dir}/{source}.parquet"))
        inferred = load_csv_table(
            spark, input_dir, f"typed_{source}", output_dir, share=0.9
        )
        return inferred.describe().select(F.lit(source).alias("source"), "*")

    return reduce(DataFrame.union, map(profile_source, DELIVERY_SCHEMAS))
