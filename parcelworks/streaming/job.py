"""Shared streaming job infrastructure: output directory, checkpointing and run modes.

Late-arriving rows must always be included. Only the job in ``reviews`` sets a watermark, and it
reconciles late rows separately. State in the other jobs grows with the number of keys. State is
stored in RocksDB rather than on the heap.
"""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from parcelworks.operators.frames import split_into_batches
from parcelworks.sources.batch_tables import KeyedTable
from parcelworks.sources.deliveries import LARGE_FILE_BYTES, with_file_id
from parcelworks.workspace import (
    is_single_machine,
    get_file_listing_settings,
    unless_set,
)

# Limits micro-batch size when processing a backlog, which also bounds the input for any one key.
MAX_BATCH_BYTES = 16 * 2**30
# By default, Spark ignores files more than a week older than the latest file.
FILE_OPTIONS = {"maxBytesPerTrigger": MAX_BATCH_BYTES, "maxFileAge": "36500d"}

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_STREAM_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}

REPLAY_BATCHES = 3


def stream_files(
    spark: SparkSession,
    folder: str,
    max_batch_bytes: int = MAX_BATCH_BYTES,
    large_file_bytes: int = LARGE_FILE_BYTES,
) -> DataFrame:
    """Recursively stream files from a directory as ``file_id, file_path, modified_at, content``.

    Large files are emitted with null ``content`` so the job can read them with parallel tasks.
    """
    options = FILE_OPTIONS | {
        "maxBytesPerTrigger": max_batch_bytes,
        "recursiveFileLookup": True,
    }
    with unless_set(spark, get_file_listing_settings(spark)):
        files = (
            spark.readStream.format("binaryFile")
            .schema(_BINARY_FILE_SCHEMA)
            .load(folder, **options)
        )
    is_large = F.col("length") > large_file_bytes
    metadata_columns = "path", "modificationTime"
    small_files = files.filter(~is_large).select(
        *metadata_columns, F.col("content").cast("string")
    )
    large_files = files.filter(is_large).select(*metadata_columns, F.lit(None))
    return with_file_id(
        small_files.union(large_files).toDF("file_path", "modified_at", "content")
    )


class StreamJob(ABC):
    """Base class for jobs that stream into a table and resume from a checkpoint in ``folder``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def writer(self, stream: DataFrame) -> DataStreamWriter:
        """Define the stream's transformations and sink."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the stored result as of the last committed batch."""

    def start(
        self, stream: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start the query with a processing-time trigger, or ``availableNow`` if no interval is set."""
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        writer = self.writer(stream).option(
            "checkpointLocation", f"{self.folder}/checkpoint"
        )
        settings = dict(_STREAM_SETTINGS)
        if is_single_machine(self.spark):
            # State partitions are never coalesced, and Spark's default would open 200 state stores.
            num_cores = self.spark.sparkContext.defaultParallelism
            settings["spark.sql.shuffle.partitions"] = str(num_cores)
        # A streaming query copies the session configuration at startup.
        with unless_set(self.spark, settings):
            return writer.trigger(**trigger).start()

    def catch_up(self, stream: DataFrame) -> None:
        """Process all available input, then stop."""
        with unless_set(self.spark, get_file_listing_settings(self.spark)):
            self.start(stream).awaitTermination()

    def replay(
        self, df: DataFrame, schema: str, order_by: str, num_batches: int = 3
    ) -> DataFrame:
        """Replay a static DataFrame through the job in ordered batches and return the result.

        The job stops after each batch and resumes from its checkpoint, simulating scheduled runs.
        """
        input_dir = f"{self.folder}/inbox"
        for batch_df in split_into_batches(df, order_by, num_batches):
            batch_df.write.mode("append").parquet(input_dir)
            reader = self.spark.readStream.schema(schema).options(**FILE_OPTIONS)
            self.catch_up(reader.parquet(input_dir))
        return self.read()


# Table sink for streaming aggregations.


class AggregateTable:
    """Upserts the groups updated by each micro-batch, keeping the latest row per key."""

    def __init__(
        self, spark: SparkSession, path: str, schema: str, *, key: Sequence[str]
    ):
        self._table = KeyedTable(
            spark, path, f"{schema}, batch_id bigint", key=key, version=["batch_id"]
        )

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        if self._table.has(batch_id):
            # A retried batch must still be evaluated, or Spark will not commit its state.
            batch_df.write.format("noop").mode("append").save()
        else:
            versioned_df = batch_df.withColumn("batch_id", F.lit(batch_id).cast("long"))
            self._table.upsert(batch_id, versioned_df)

    def follow(self, aggregated_stream: DataFrame) -> DataStreamWriter:
        """Return an update-mode writer that upserts the aggregates into the table."""
        return aggregated_stream.writeStream.outputMode("update").foreachBatch(
            self._store
        )

    def read(self) -> DataFrame:
        """Read the latest aggregates for each group."""
        return self._table.read().drop("batch_id")
