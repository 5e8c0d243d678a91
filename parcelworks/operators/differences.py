"""Multiset diff of two tables that have no reliable primary key.

Counting every distinct row on both sides would shuffle both tables, even though two versions of an
export are mostly identical. Instead, rows are bucketed into ranges over a few columns, and each
range gets an order-independent checksum that is partially aggregated before the shuffle. Only
ranges with mismatched checksums are then compared value by value.

A checksum consists of the row count and the sums of three 64-bit row hashes. Sums are used because
duplicate rows would cancel out under XOR.
"""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, StructField

from parcelworks.functions import as_column, quoted
from parcelworks.operators.frames import map_columns, null_nans
from parcelworks.operators.ordering import with_slices
from parcelworks.workspace import stored

_NUM_HASHES = 3
_ROW, _SIGN, _RANGE = "_row", "_sign", "_range"
_MICROSECOND_FORMAT_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def _null_safe_hash_inputs(field: StructField) -> list[Column]:
    """Encode nulls explicitly: Spark's hashes skip them, even nested, so shifted values collide."""
    value = as_column(field.name)
    if isinstance(field.dataType, AtomicType):
        return [value.isNull(), value]
    return [F.to_json(F.array(value), _MICROSECOND_FORMAT_OPTIONS)]


def _union_with_sign(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Union old rows (sign -1) with new rows (sign 1), normalising NaN and negative zero."""
    old_types, new_types = (
        {(c.lower(), dtype) for c, dtype in df.dtypes} for df in (old_df, new_df)
    )
    if mismatched_cols := sorted({name for name, _ in old_types ^ new_types}):
        raise ValueError(
            f"the tables differ in the columns {', '.join(mismatched_cols)}"
        )
    signed_df = old_df.withColumn(_SIGN, F.lit(-1)).unionByName(
        new_df.withColumn(_SIGN, F.lit(1))
    )
    float_cols = [name for name, dtype in old_df.dtypes if dtype in ("float", "double")]
    # Use abs() to normalise -0.0 to 0.0, since the two are equal.
    return map_columns(
        null_nans(signed_df),
        float_cols,
        lambda x: F.when(x == 0, F.abs(x)).otherwise(x),
    )


def _filter_to_differing_ranges(
    signed_df: DataFrame, range_by: Sequence[str]
) -> DataFrame:
    """Keep only rows in ranges whose old and new checksums differ."""
    hash_inputs = [
        expr
        for field in signed_df.drop(_SIGN).schema
        for expr in _null_safe_hash_inputs(field)
    ]
    hashes = (
        F.xxhash64(F.lit(seed), *hash_inputs).cast("decimal(20, 0)")
        for seed in range(_NUM_HASHES)
    )
    mismatch_flags = (F.sum(term * F.col(_SIGN)) != 0 for term in (F.lit(1), *hashes))
    range_keys = {f"{_RANGE}_{i}": as_column(name) for i, name in enumerate(range_by)}
    bucketed_df = with_slices(
        signed_df.withColumns(range_keys), list(range_keys), _RANGE
    ).drop(*range_keys)
    range_flags_df = bucketed_df.groupBy(_RANGE).agg(
        reduce(or_, mismatch_flags).alias("differs")
    )
    # Safe to broadcast: there are at most ``ordering.MAX_BOUNDARIES`` + 1 ranges.
    differing_ranges_df = F.broadcast(stored(range_flags_df.filter(F.col("differs"))))
    return bucketed_df.join(differing_ranges_df, _RANGE, "left_semi").drop(_RANGE)


def table_diff(
    old_df: DataFrame, new_df: DataFrame, range_by: Sequence[str] | None = None
) -> DataFrame:
    """Return the rows whose occurrence counts differ between two tables with the same columns.

    Each distinct row appears once, with ``old_copies``, ``new_copies`` and ``change`` (``added`` if
    the new table has more copies, otherwise ``removed``). Comparison is exact and null-safe, NaN
    is treated as null, and -0.0 equals 0.0.

    ``range_by`` lists the columns along which differences tend to cluster (default: the first
    column) and only affects performance. An empty sequence skips checksums and compares all rows,
    which is faster when differences are widespread. Otherwise the tables are scanned three times.
    """
    signed_df = _union_with_sign(old_df, new_df)
    if range_by := old_df.columns[:1] if range_by is None else range_by:
        signed_df = _filter_to_differing_ranges(signed_df, range_by)
    old_copies = F.count_if(F.col(_SIGN) < 0)
    new_copies = F.count_if(F.col(_SIGN) > 0)
    change_type = F.when(new_copies > old_copies, "added").when(
        new_copies < old_copies, "removed"
    )
    diff_struct = F.struct(
        old_copies.alias("old_copies"),
        new_copies.alias("new_copies"),
        change_type.alias("change"),
    )
    columns = list(map(quoted, old_df.columns))
    counts_df = signed_df.groupBy(columns).agg(diff_struct.alias(_ROW))
    return counts_df.filter(F.col(_ROW)["change"].isNotNull()).select(
        *columns, f"{_ROW}.*"
    )
