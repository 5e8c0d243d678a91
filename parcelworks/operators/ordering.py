"""Exact window functions for groups too large for a single task.

A Spark window processes each group in one task. This module samples the data to find large groups
and the range boundaries that split them into ordered slices. The window runs per slice, and a
summary with one row per slice supplies offsets and adjacent rows. Sampling only affects load
balancing: any boundaries give the same result, and as literals they are stable across task retries.

The input is scanned up to three times, so materialise it first if it is expensive to compute.
"""

from collections import Counter
from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from parcelworks.functions import ColumnOrName, as_column, constant_array
from parcelworks.workspace import materialize

SLICES_PER_TASK = 16
# Caps the sample size, and therefore everything this module collects or broadcasts.
MAX_BOUNDARIES = 65_535
MIN_TASK_ROWS = 100_000

_SLICE_COL = "_slice"
_POINT_COL = "_point"
_GROUP_COL = "_group"
_TASK_COL = "_task"


def _sample_sort_keys(df: DataFrame, columns: Sequence[str]) -> list[Row]:
    """Sample distinct sort keys uniformly; return (first column, key JSON) in ascending order."""
    spark = df.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    num_tasks = max(shuffle_partitions, spark.sparkContext.defaultParallelism)
    sample_size = min(SLICES_PER_TASK * num_tasks, MAX_BOUNDARIES)
    key_hash = F.xxhash64(*columns)
    buckets = df.groupBy(F.pmod(key_hash, sample_size))
    sample_df = buckets.agg(*(F.min_by(name, key_hash).alias(name) for name in columns))
    key_json = F.to_json(F.struct(*columns))
    return (
        sample_df.orderBy(*columns)
        .limit(sample_size)
        .select(columns[0], key_json)
        .collect()
    )


def _assign_slices(
    df: DataFrame, columns: Sequence[str], boundaries: Sequence[str]
) -> DataFrame:
    """Add a slice ID (count of ``boundaries`` <= the key) using binary search in generated code."""
    key_schema = df.select(*columns).schema.toNullable()
    df = df.withColumns(
        {_POINT_COL: F.struct(*columns).cast(key_schema), _SLICE_COL: F.lit(0)}
    )
    array_schema = F.lit(ArrayType(key_schema).json())
    node = F.col(_SLICE_COL)
    for depth in reversed(range(len(boundaries).bit_length())):
        level_json = ",".join(boundaries[2**depth - 1 :: 2 ** (depth + 1)])
        boundary = F.get(F.from_json(F.lit(f"[{level_json}]"), array_schema), node)
        df = df.withColumn(
            _SLICE_COL, 2 * node + F.when(boundary <= F.col(_POINT_COL), 1).otherwise(0)
        )
    return df.drop(_POINT_COL)


def with_slices(df: DataFrame, order_by: Sequence[str], output_col: str) -> DataFrame:
    """Add a slice ID that increases with ``order_by`` and splits the rows roughly evenly."""
    boundaries = [key_json for _, key_json in _sample_sort_keys(df, order_by)]
    return _assign_slices(df, order_by, boundaries).withColumnRenamed(
        _SLICE_COL, output_col
    )


def number_rows(
    df: DataFrame, order_by: Sequence[str], output_col: str = "row_label"
) -> DataFrame:
    """Sort all rows and prepend a 1-based row number column, using a single shuffle.

    ``order_by`` must uniquely identify a row. Slices are counted, then distributed evenly and in
    order across consecutive partitions, so the result is globally sorted as with ``orderBy``.
    """
    return number_subsets(df, order_by, [F.lit(True)], output_col)[0]


def number_subsets(
    df: DataFrame,
    order_by: Sequence[str],
    predicates: Sequence[Column],
    output_col: str = "row_label",
) -> list[DataFrame]:
    """Apply ``number_rows`` to the rows matching each predicate, sharing one sample and count."""
    sliced_df = with_slices(df, order_by, _SLICE_COL)
    slice_counts = (
        sliced_df.groupBy(_SLICE_COL).agg(*map(F.count_if, predicates)).collect()
    )
    return [
        _number_sliced_rows(
            sliced_df.filter(predicate),
            order_by,
            {row[0]: row[i] for row in slice_counts},
            output_col,
        )
        for i, predicate in enumerate(predicates, 1)
    ]


def _number_sliced_rows(
    sliced_df: DataFrame,
    order_by: Sequence[str],
    slice_sizes: Mapping[int, int],
    output_col: str,
) -> DataFrame:
    offsets = list(
        accumulate(
            (slice_sizes.get(i, 0) for i in range(max(slice_sizes, default=0))),
            initial=0,
        )
    )
    total_rows = max(sum(slice_sizes.values()), 1)
    parallelism = sliced_df.sparkSession.sparkContext.defaultParallelism
    shuffle_partitions = int(
        sliced_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    num_tasks = max(parallelism, min(shuffle_partitions, total_rows // MIN_TASK_ROWS))
    slice_offset = F.get(constant_array(offsets), _SLICE_COL).cast("long")
    assigned_df = sliced_df.withColumn(
        _TASK_COL, (slice_offset / total_rows * num_tasks).cast("int")
    )
    row_number = slice_offset + F.row_number().over(
        Window.partitionBy(_TASK_COL, _SLICE_COL).orderBy(*order_by)
    )
    return (
        assigned_df.repartitionById(num_tasks, _TASK_COL)
        .select(row_number.alias(output_col), "*")
        .sortWithinPartitions(_TASK_COL, _SLICE_COL, *order_by)
        .drop(_TASK_COL, _SLICE_COL)
    )


def with_group_positions(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    *,
    weight: str | None = None,
    neighbours: Sequence[str] = (),
) -> DataFrame:
    """Add each row's position within its group; ``order_by`` must be unique within a group.

    Adds ``position`` (running count including the current row) and ``group_size``, both weighted
    by ``weight`` if given. The ``previous`` and ``following`` structs hold the lag and lead of the
    ``neighbours`` columns, and are null at group boundaries.
    """
    hashed_df = df.withColumn(_GROUP_COL, F.xxhash64(F.lit(0), *keys))
    sample = _sample_sort_keys(hashed_df, [_GROUP_COL, *order_by])
    sample_counts = Counter(group_hash for group_hash, _ in sample)
    large_groups = {
        group_hash
        for group_hash, n in sample_counts.items()
        if not keys or n > SLICES_PER_TASK // 2
    }
    row_weight = F.col(weight) if weight else F.lit(1)
    neighbour_struct = F.struct(*neighbours) if neighbours else None
    if not large_groups:
        return df.withColumns(
            _window_columns(
                keys, order_by, row_weight, neighbour_struct, neighbour_struct
            )
        )

    boundaries = [
        key_json for group_hash, key_json in sample if group_hash in large_groups
    ]
    sliced_df = _assign_slices(hashed_df, [_GROUP_COL, *order_by], boundaries)
    group_keys = [_GROUP_COL, *keys]
    slice_keys = [_GROUP_COL, *keys, _SLICE_COL]
    context_df = _slice_context(
        sliced_df.filter(F.col(_GROUP_COL).isin(*large_groups)),
        group_keys,
        order_by,
        row_weight,
        neighbour_struct,
    )
    windowed_df = sliced_df.withColumns(
        _window_columns(
            slice_keys, order_by, row_weight, neighbour_struct, neighbour_struct
        )
    )
    adjusted_cols = {
        "position": F.col("position") + F.coalesce("_context.before", F.lit(0)),
        "group_size": F.coalesce("_context.group_size", "group_size"),
    }
    if neighbours:
        adjusted_cols |= {
            c: F.coalesce(c, f"_context.{c}") for c in ("previous", "following")
        }
    join_condition = [
        F.col(f"own.{key}").eqNullSafe(F.col(f"rest.{key}")) for key in slice_keys
    ]
    return (
        windowed_df.alias("own")
        .join(F.broadcast(context_df.alias("rest")), join_condition, "left")
        .select("own.*", "_context")
        .withColumns(adjusted_cols)
        .drop("_context", _GROUP_COL, _SLICE_COL)
    )


def _window_columns(
    keys: Sequence[str],
    order_by: Sequence[str],
    row_weight: Column,
    last_row: Column | None,
    first_row: Column | None,
) -> dict[str, Column]:
    """Build the window expressions for ``with_group_positions``, over rows or slice summaries."""
    window = Window.partitionBy(*keys).orderBy(*order_by)
    start = Window.unboundedPreceding
    columns = {
        "position": F.sum(row_weight).over(
            window.rowsBetween(start, Window.currentRow)
        ),
        "group_size": F.sum(row_weight).over(
            window.rowsBetween(start, Window.unboundedFollowing)
        ),
    }
    if last_row is not None:
        columns["previous"] = F.lag(last_row).over(window)
        columns["following"] = F.lead(first_row).over(window)
    return columns


def _slice_context(
    sliced_df: DataFrame,
    group_keys: Sequence[str],
    order_by: Sequence[str],
    row_weight: Column,
    neighbour_struct: Column | None,
) -> DataFrame:
    """Return each slice's offset, group size and neighbours, in at most two rows per boundary."""
    agg_exprs = [F.sum(row_weight).alias("_rows")]
    edge_rows = (None, None)
    if neighbour_struct is not None:
        sort_key = F.struct(*order_by)
        agg_exprs += [
            F.max_by(neighbour_struct, sort_key).alias("_last"),
            F.min_by(neighbour_struct, sort_key).alias("_first"),
        ]
        edge_rows = (F.col("_last"), F.col("_first"))
    window_cols = _window_columns(group_keys, [_SLICE_COL], F.col("_rows"), *edge_rows)
    window_cols["before"] = window_cols.pop("position") - F.col("_rows")
    context = F.struct(*(column.alias(name) for name, column in window_cols.items()))
    summary_df = sliced_df.groupBy(*group_keys, _SLICE_COL).agg(*agg_exprs)
    return summary_df.select(*group_keys, _SLICE_COL, context.alias("_context"))


def rank_distinct_values(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Return each group's distinct non-null values with ``rows_below`` and ``group_size``.

    Join the result back to ``df`` to rank its rows, with ties sharing a rank.
    """
    counts_df = materialize(
        df.filter(F.col(value_col).isNotNull()).groupBy(*keys, value_col).count()
    )
    rows_below = F.col("position") - F.col("count")
    ranked_df = with_group_positions(counts_df, keys, [value_col], weight="count")
    return ranked_df.select(
        *keys, value_col, rows_below.alias("rows_below"), "group_size"
    )


# Exact quantiles for groups of any size.
#
# Spark's ``percentile`` and ``median`` hold a group's values in one task's memory. These functions
# instead count each distinct value, rank the values slice by slice, and use a regular aggregation
# to select those at the target ranks.


def _interpolate_quantile(quantile: float) -> Column:
    rank = quantile * (F.col("group_size") - 1)
    lower = F.min(F.when(F.col("position") > F.floor(rank), F.col("_value")))
    upper = F.min(F.when(F.col("position") > F.ceil(rank), F.col("_value")))
    fraction = F.max(rank) % 1
    return F.when(lower == upper, lower).otherwise(
        lower * (1 - fraction) + upper * fraction
    )


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: ColumnOrName,
    quantiles: Mapping[str, float],
    *,
    count_as: str | None = None,
    sums: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Return one row per group with the named ``quantiles`` of its non-null values.

    Quantile q is linearly interpolated at position q(n - 1) of the sorted values. The value count
    (``count_as``) and ``sums`` over the same rows are computed without an extra pass.
    """
    sum_exprs = {"_rows": F.lit(1), **(sums or {})}
    non_null_df = df.withColumn("_value", as_column(value_col)).filter(
        F.col("_value").isNotNull()
    )
    counts_df = non_null_df.groupBy(*keys, "_value").agg(
        *(F.sum(expr).alias(name) for name, expr in sum_exprs.items())
    )
    ranked_df = with_group_positions(
        materialize(counts_df), keys, ["_value"], weight="_rows"
    )
    result_df = ranked_df.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in sum_exprs),
        *(
            _interpolate_quantile(quantile).alias(name)
            for name, quantile in quantiles.items()
        ),
    )
    return (
        result_df.withColumnRenamed("_rows", count_as)
        if count_as
        else result_df.drop("_rows")
    )


def exact_median(
    df: DataFrame,
    keys: Sequence[str],
    value_col: ColumnOrName,
    output_col: str,
    *,
    count_as: str | None = None,
) -> DataFrame:
    """Return each group's median, averaging the two middle values when the count is even."""
    return exact_quantiles(df, keys, value_col, {output_col: 0.5}, count_as=count_as)
