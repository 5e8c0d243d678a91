"""Shared DataFrame transformations for columns, rows and time series."""

import datetime as dt
from collections.abc import Callable, Iterable, Mapping, Sequence
from typing import Literal

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from parcelworks.functions import (
    DATE_LAYOUTS,
    MIXED_LAYOUTS,
    as_column,
    fitting_layout,
    nan_to_null,
    columns_except,
    quoted,
)


def create_small_dataframe(
    spark: SparkSession, ddl: str, rows: Iterable[Sequence[object]]
) -> DataFrame:
    """Create a small single-partition DataFrame via Arrow, so reading it needs no Python worker."""
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return spark.createDataFrame(table, ddl).coalesce(1)


# Row-wise transformations of multiple columns. Unlisted columns pass through unchanged.


def map_columns(
    df: DataFrame, columns: Iterable[str], transform: Callable[[Column], Column]
) -> DataFrame:
    """Apply ``transform`` to each listed column, preserving column order and name casing."""
    original_names = {name.lower(): name for name in df.columns}
    return df.withColumns(
        {original_names.get(c.lower(), c): transform(as_column(c)) for c in columns}
    )


def null_nans(df: DataFrame) -> DataFrame:
    """Replace NaN with null in all floating-point columns."""
    float_cols = [name for name, dtype in df.dtypes if dtype in ("float", "double")]
    return map_columns(df, float_cols, nan_to_null)


def convert_currency(
    df: DataFrame, columns: Iterable[str], units_per_usd: float
) -> DataFrame:
    """Convert amounts to US dollars at a fixed rate."""
    return map_columns(df, columns, lambda amount: amount / float(units_per_usd))


def move_column(df: DataFrame, col_name: str, index: int) -> DataFrame:
    """Move a column to the given zero-based index."""
    other_cols = columns_except(df, [col_name])
    return df.select(*map(quoted, [*other_cols[:index], col_name, *other_cols[index:]]))


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns, raising on missing columns that Spark would silently ignore."""
    existing_cols = {name.lower() for name in df.columns}
    missing_cols = [name for name in mapping if name.lower() not in existing_cols]
    if missing_cols:
        raise ValueError(f"no such columns: {', '.join(missing_cols)}")
    return df.withColumnsRenamed(dict(mapping))


def detect_date_format(
    df: DataFrame,
    col_name: str,
    order_by: Sequence[str],
    formats: Sequence[str] = DATE_LAYOUTS,
) -> str:
    """Infer which of ``formats`` a string column uses from its first non-null value.

    Using one format per column prevents ``03/04/2020`` from parsing as March in one row and April
    in the next. Returns ``MIXED_LAYOUTS`` if the first value matches no format. Finding that value
    takes a single scan of the given columns and no shuffle.
    """
    non_null_df = df.where(F.col(col_name).isNotNull()).select(*order_by, col_name)
    first_row = (
        non_null_df.orderBy(*order_by)
        .limit(1)
        .select(fitting_layout(col_name, formats))
        .first()
    )
    return (first_row and first_row[0]) or MIXED_LAYOUTS


# Row selection: filters with explicit null handling, and deduplication.
#
# Deduplication always uses an aggregate, so skewed keys are partially aggregated within each task
# before the shuffle.


def differs_or_null(col_name: str, value: object) -> Column:
    """Return a null-safe inequality predicate; unlike ``!=``, it also matches nulls."""
    return ~F.col(col_name).eqNullSafe(value)


def is_in_or_null(col_name: str, values: Sequence[object]) -> Column:
    """Match ``values`` or null: the rows kept by ``DELETE ... WHERE col_name NOT IN (values)``."""
    return F.col(col_name).isin(*values) | F.col(col_name).isNull()


def through_month_of(
    col_name: str, start: dt.date, as_of: dt.date | None = None
) -> Column:
    """Match dates from ``start`` through the first of the ``as_of`` month (default: today)."""
    return F.col(col_name).between(start, (as_of or dt.date.today()).replace(day=1))


def _select_one_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    agg_func: Callable[..., Column],
    count_as: str | None = None,
) -> DataFrame:
    value_cols = columns_except(df, keys)
    grouped = df.groupBy(*map(quoted, keys))
    row_count = F.count("*").alias("_rows")
    if len(order_by) == 1:
        # Avoid structs so that fixed-width columns can use a hash aggregate, which needs no sort.
        deduped_df = grouped.agg(
            row_count, *(agg_func(quoted(c), *order_by).alias(c) for c in value_cols)
        )
    else:
        selected_row = agg_func(F.struct(*map(quoted, value_cols)), F.struct(*order_by))
        deduped_df = grouped.agg(row_count, selected_row.alias("_row")).select(
            "*", "_row.*"
        )
    count_cols = [F.col("_rows").alias(count_as)] if count_as else []
    return deduped_df.select(*map(quoted, df.columns), *count_cols)


def first_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    *,
    count_as: str | None = None,
) -> DataFrame:
    """Return the first row for each key, optionally with the key's row count."""
    return _select_one_per_key(df, keys, order_by, F.min_by, count_as)


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row for each key, preserving any nulls in that row."""
    return _select_one_per_key(df, keys, order_by, F.max_by)


def deduplicate_rows(
    df: DataFrame, order_by: Sequence[str], *, ignore: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate on all columns except ``order_by`` and ``ignore``, keeping the first row."""
    return first_per_key(df, columns_except(df, [*order_by, *ignore]), order_by)


def bottom_k(df: DataFrame, order_by: Sequence[str], k: int) -> DataFrame:
    """Return the ``k`` lowest rows in ascending order, nulls first."""
    return df.orderBy(*(F.asc_nulls_first(name) for name in order_by)).limit(k)


# Splitting a stored feed into its ingestion batches.


def split_into_batches(
    df: DataFrame, order_by: str, num_batches: int
) -> list[DataFrame]:
    """Split rows into equal-width ranges of a non-null ID or time column, oldest first.

    The split is deterministic, so a resumed job sees the same batches for the same input.
    Each batch is a range filter, which allows data skipping based on Parquet statistics.
    """
    min_value, max_value = df.agg(F.min(order_by), F.max(order_by)).first()
    if min_value is None:
        return [df] * num_batches
    batches, remaining_df = [], df
    for i in range(1, num_batches):
        upper_bound = F.lit(
            min_value + (max_value - min_value) * i // num_batches
        ).cast(df.schema[order_by].dataType)
        batches.append(remaining_df.where(F.col(order_by) <= upper_bound))
        remaining_df = df.where(F.col(order_by) > upper_bound)
    return [*batches, remaining_df]


# Data profiling: frequencies, missing values and cardinalities.


def value_counts(
    df: DataFrame, col_name: str, *group_cols: str, weight: str | None = None
) -> DataFrame:
    """Count each non-null value of a column per ``group_cols`` group, most frequent first."""
    grouped = df.where(F.col(col_name).isNotNull()).groupBy(*group_cols, col_name)
    counts_df = grouped.agg(F.sum(weight or F.lit(1)).alias("row_count"))
    return counts_df.orderBy(*group_cols, F.desc("row_count"), col_name)


def null_counts(df: DataFrame) -> DataFrame:
    """Count nulls and NaNs in every column in one pass; columns with neither report 0."""
    count_exprs = (
        F.count_if(as_column(name).isNull()).alias(name) for name in df.columns
    )
    return (
        null_nans(df).agg(*count_exprs).unpivot([], None, "column_name", "null_count")
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute exact statistics for every column in one pass over the table.

    Returns ``row_count``, ``null_count``, ``distinct_count``, ``top_count`` (frequency of the most
    common value, a measure of skew) and, for string columns, ``max_length``.
    """

    def cast_to_string(name: str, dtype: str) -> Column:
        # Adding zero normalises -0.0 to 0.0, so they count as the same value.
        value = (
            as_column(name) + 0.0 if dtype in ("float", "double") else as_column(name)
        )
        return value.cast("string").alias(name)

    strings_df = null_nans(df).select(
        *(cast_to_string(name, dtype) for name, dtype in df.dtypes)
    )
    counts_df = (
        strings_df.unpivot([], None, "column_name", "value")
        .groupBy("column_name", "value")
        .count()
    )
    # Add a zero-count placeholder row per column so that empty tables still get a profile.
    placeholders_df = df.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(df.columns)).alias("column_name"), F.lit(0).alias("count")
    )
    is_null = F.col("value").isNull()
    is_string = F.col("column_name").isin(
        [name for name, dtype in df.dtypes if dtype == "string"]
    )
    return (
        counts_df.unionByName(placeholders_df, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            F.sum("count").alias("row_count"),
            F.sum(F.when(is_null, F.col("count")).otherwise(0)).alias("null_count"),
            F.count("value").alias("distinct_count"),
            F.max(F.when(is_null, 0).otherwise(F.col("count"))).alias("top_count"),
            F.max(F.when(is_string, F.length("value"))).alias("max_length"),
        )
    )


# Time series with one row per key and date, so window sizes are bounded by the date range.


def pivot_series(
    df: DataFrame,
    date_col: str,
    series_col: str,
    value_col: str,
    output_cols: Mapping[str, str],
) -> DataFrame:
    """Pivot series to wide format, with one row per date in any series and nulls for gaps.

    ``output_cols`` maps each series to its column name. Equivalent to chained full outer joins on
    the date, but uses a single aggregation. Duplicate rows for a series and date fail the query.
    """

    def aggregate_series(code: str) -> Column:
        matches_series = F.col(series_col) == code
        duplicate_error = F.raise_error(
            F.concat_ws(" ", F.lit(f"{code} has several values on"), date_col)
        )
        series_value = F.max(F.when(matches_series, F.col(value_col)))
        return F.when(F.count_if(matches_series) > 1, duplicate_error).otherwise(
            series_value
        )

    agg_exprs = (
        aggregate_series(code).alias(name) for code, name in output_cols.items()
    )
    return (
        df.where(F.col(series_col).isin(*output_cols)).groupBy(date_col).agg(*agg_exprs)
    )


def forward_fill(
    df: DataFrame,
    keys: Sequence[str],
    date_col: str,
    output_col: str,
    step: Literal["day", "month"],
    *,
    until: Column | None = None,
) -> DataFrame:
    """Forward-fill each series by day or month, writing each period's date to ``output_col``.

    The last row of a series is emitted once, or filled through ``until`` if given.
    """
    next_date = F.lead(date_col).over(Window.partitionBy(*keys).orderBy(date_col))
    end_date = F.col(date_col) if until is None else F.greatest(date_col, until)
    ranges_df = df.withColumn(
        "_through", F.coalesce(F.date_sub(next_date, 1), end_date)
    )
    one = F.lit(1)
    interval = (
        F.make_ym_interval(months=one)
        if step == "month"
        else F.make_dt_interval(days=one)
    )
    periods = F.sequence(date_col, "_through", interval)
    return ranges_df.withColumn(output_col, F.explode(periods)).drop("_through")


def lag_by_period(
    value_col: str, keys: Sequence[str], period: Column, offset: int
) -> Column:
    """Return a series' value exactly ``offset`` periods earlier, or null if it is missing."""
    window = Window.partitionBy(*keys).orderBy(period).rangeBetween(-offset, -offset)
    return F.max(value_col).over(window)
