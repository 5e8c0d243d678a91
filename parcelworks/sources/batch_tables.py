"""Parquet tables with exactly-once writes of numbered batches.

Each batch has its own directory and is committed only once Spark writes its success marker. A
replayed batch is skipped, and a partially written one is overwritten. Each table assumes a single
writer at a time and increasing batch IDs.
"""

from collections.abc import Sequence
from itertools import islice

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from parcelworks.operators.frames import last_per_key
from parcelworks.sources import filesystem

# A range of this many consecutive keys yields a partition of a few hundred megabytes.
RANGE_WIDTH = 2**22
# Range IDs wrap at this value, which caps the partition count and the IDs a lookup collects.
MAX_RANGES = 1024

_RANGE_COLUMN = "key_range"
_SUCCESS_MARKER_OPTION = "mapreduce.fileoutputcommitter.marksuccessfuljobs"
_BATCH_PREFIX = "batch-"


class BatchLog:
    """An append-only table."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark = spark
        self.path = path
        self.schema = schema

    def _folder(self, batch_id: int) -> str:
        return f"{self.path}/{_BATCH_PREFIX}{batch_id}"

    def has(self, batch_id: int) -> bool:
        """Return whether a batch has been committed."""
        return filesystem.exists(self.spark, f"{self._folder(batch_id)}/_SUCCESS")

    def _started(self, after: int, upto: int | None) -> list[int]:
        names = filesystem.list_names(self.spark, self.path)
        ids = (
            int(name.removeprefix(_BATCH_PREFIX))
            for name in names
            if name.startswith(_BATCH_PREFIX)
        )
        return sorted(i for i in ids if after < i and (upto is None or i <= upto))

    def batch_ids(self, after: int = -1, upto: int | None = None) -> list[int]:
        """List the committed batch IDs in ``(after, upto]``, in ascending order."""
        return list(filter(self.has, self._started(after, upto)))

    def newest(self, upto: int | None = None) -> list[int]:
        """List only the latest committed batch ID, if any, without checking older batches."""
        return list(islice(filter(self.has, reversed(self._started(-1, upto))), 1))

    def append(self, batch_id: int, df: DataFrame, *partition_by: str) -> None:
        """Write a batch unless it is already committed."""
        if not self.has(batch_id):
            writer = df.write.mode("overwrite").option(_SUCCESS_MARKER_OPTION, True)
            writer.parquet(self._folder(batch_id), partitionBy=list(partition_by))

    def read(self, batch_ids: Sequence[int] | None = None) -> DataFrame:
        """Read the given batches, or all committed batches by default."""
        if batch_ids is None:
            batch_ids = self.batch_ids()
        if not batch_ids:
            return (
                self.spark.range(0)
                .drop("id")
                .to(StructType.fromDDL(self.schema))
                .limit(0)
            )
        return self.spark.read.schema(self.schema).parquet(
            *map(self._folder, batch_ids)
        )


class KeyedTable:
    """A merge-on-read table that keeps the row with the highest version for each key.

    An upsert writes only its own rows, so its cost is independent of table size, and readers
    deduplicate by key. To keep reads cheap, every ``compact_every`` upserts are compacted into a
    new snapshot. Older snapshots are retained for time travel.

    If ``range_width`` is set, the first key column must be numeric and non-null. Snapshots are then
    range-partitioned on that column, which enables partition pruning for lookups.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        *,
        key: Sequence[str],
        version: Sequence[str],
        compact_every: int = 16,
        range_width: int | None = None,
    ):
        self.key = list(key)
        self.version = list(version)
        self.compact_every = compact_every
        self.range_width = range_width
        self._snapshots = BatchLog(
            spark, f"{path}/snapshots", f"{schema}, {_RANGE_COLUMN} bigint"
        )
        self._upserts = BatchLog(spark, f"{path}/upserts", schema)

    def _parts(self, upto: int | None) -> tuple[list[int], list[int]]:
        snapshot_ids = self._snapshots.newest(upto)
        return snapshot_ids, self._upserts.batch_ids(
            after=max(snapshot_ids, default=-1), upto=upto
        )

    def has(self, batch_id: int) -> bool:
        """Return whether a batch has been merged."""
        return self._upserts.has(batch_id) or self._snapshots.has(batch_id)

    def last_batch(self) -> int:
        """Return the ID of the latest merged batch, or -1 if there is none."""
        snapshot_ids, upsert_ids = self._parts(None)
        return max(snapshot_ids + upsert_ids, default=-1)

    def upsert(self, batch_id: int, df: DataFrame) -> None:
        """Merge a batch into the table, unless it has been merged already."""
        if self.has(batch_id):
            return
        snapshot_ids, upsert_ids = self._parts(None)
        latest_id = max(snapshot_ids + upsert_ids, default=-1)
        if batch_id <= latest_id:
            raise ValueError(
                f"batch {batch_id} is new, but batch {latest_id} is already merged"
            )
        if snapshot_ids and len(upsert_ids) + 1 < self.compact_every:
            self._upserts.append(batch_id, last_per_key(df, self.key, self.version))
            return
        merged_df = self._versions(
            self._snapshots.read(snapshot_ids), upsert_ids
        ).unionByName(df)
        latest_df = last_per_key(merged_df, self.key, self.version)
        if self.range_width:
            # Rebalancing avoids small files while splitting a skewed range across many tasks.
            rebalanced_df = latest_df.withColumn(_RANGE_COLUMN, self._key_range()).hint(
                "rebalance", _RANGE_COLUMN
            )
            self._snapshots.append(batch_id, rebalanced_df, _RANGE_COLUMN)
        else:
            self._snapshots.append(batch_id, latest_df)

    def _key_range(self) -> Column:
        return F.pmod(F.floor(F.col(self.key[0]) / self.range_width), MAX_RANGES)

    def lookup(self, keys_df: DataFrame, upto: int | None = None) -> DataFrame:
        """Read all stored versions matching ``keys_df``, which holds the full key or a prefix of it."""
        snapshot_ids, upsert_ids = self._parts(upto)
        snapshot_df = self._snapshots.read(snapshot_ids)
        if self.range_width and snapshot_ids:
            (key_ranges,) = keys_df.agg(F.collect_set(self._key_range())).first()
            snapshot_df = snapshot_df.filter(F.col(_RANGE_COLUMN).isin(key_ranges))
        versions_df = self._versions(snapshot_df, upsert_ids)
        join_cond = [
            F.col(f"held.{name}").eqNullSafe(F.col(f"asked.{name}"))
            for name in keys_df.columns
        ]
        return versions_df.alias("held").join(
            keys_df.distinct().alias("asked"), join_cond, "left_semi"
        )

    def _versions(self, snapshot_df: DataFrame, upsert_ids: list[int]) -> DataFrame:
        base_df = snapshot_df.drop(_RANGE_COLUMN)
        return base_df.union(self._upserts.read(upsert_ids)) if upsert_ids else base_df

    def read(self, upto: int | None = None) -> DataFrame:
        """Read the latest row for each key, optionally as of batch ``upto``.

        The snapshot is not shuffled as long as the upserted keys are small enough to broadcast.
        """
        snapshot_ids, upsert_ids = self._parts(upto)
        snapshot_df = self._snapshots.read(snapshot_ids).drop(_RANGE_COLUMN)
        if not upsert_ids:
            return snapshot_df
        upserts_df = self._upserts.read(upsert_ids)
        join_cond = [
            snapshot_df[name].eqNullSafe(upserts_df[name]) for name in self.key
        ]
        unmatched_df = snapshot_df.join(
            upserts_df.select(*self.key), join_cond, "left_anti"
        )
        matched_df = snapshot_df.join(
            upserts_df.select(*self.key), join_cond, "left_semi"
        )
        return unmatched_df.union(
            last_per_key(matched_df.union(upserts_df), self.key, self.version)
        )

    def effect_of(self, df: DataFrame, upto: int) -> DataFrame:
        """Compute the changelog from merging ``df`` into the table as of batch ``upto``.

        For each key in ``df``, returns the previous row, if any, with ``sign`` -1 and the row after
        the merge with ``sign`` 1. Only rows for those keys are aggregated.
        """
        existing_df = self.lookup(df.select(*self.key), upto)
        candidates_df = existing_df.withColumn(
            "sign", F.explode(F.lit([-1, 1]))
        ).unionByName(df.withColumn("sign", F.lit(1)))
        return last_per_key(candidates_df, [*self.key, "sign"], self.version)
