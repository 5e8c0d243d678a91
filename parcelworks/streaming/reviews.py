"""Stream-stream join of postings and their moderation reviews.

Spark buffers each row until the watermark rules out further matches, which keeps join state
bounded. It silently drops rows that arrive behind the watermark or whose matching row has already
been evicted. These rows must still be included here, so each micro-batch also logs its input rows
and flags those behind the watermark as *late*. When the result is read, a batch join backfills the
matches for the late rows only.
"""

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from parcelworks.functions import parse_date
from parcelworks.operators.frames import split_into_batches
from parcelworks.sources.batch_tables import BatchLog
from parcelworks.sources.tables import SCHEMAS
from parcelworks.streaming.job import FILE_OPTIONS, REPLAY_BATCHES, StreamJob
from parcelworks.workspace import materialize, new_scratch_path, stored, unless_set

_POSTING_COLUMNS = ["row_id", "posted_at"]
_REVIEW_COLUMNS = ["row_id", "review_id", "reviewed_at", "verdict"]
_PAIR_COLUMNS = ["row_id", "review_id", "posted_at", "reviewed_at", "verdict"]
_PAIR_SCHEMA = (
    "row_id bigint, review_id bigint, posted_at timestamp_ntz, reviewed_at timestamp_ntz, "
    "verdict string"
)
_MICROSECOND = dt.timedelta(microseconds=1)

_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"
# By default, a join opens four state stores per partition. Only RocksDB can combine them into one.
_JOIN_STATE_SETTINGS = {"spark.sql.streaming.join.stateFormatVersion": "3"}
_CATCH_UP_SETTINGS = {
    # With changelog checkpointing, each restart would replay earlier runs' inserts and evictions.
    f"{_STATE_STORE_PREFIX}.rocksdb.changelogCheckpointing.enabled": "false",
    # The row count is only used in query progress metrics and costs a lookup before every write.
    f"{_STATE_STORE_PREFIX}.rocksdb.trackTotalNumberOfRows": "false",
}


def _to_epoch_micros(name: str) -> Column:
    """Convert a naive timestamp to epoch microseconds, regardless of the session time zone."""
    return F.timestamp_diff(
        "MICROSECOND", F.lit("1970-01-01").cast("timestamp_ntz"), name
    )


class PostingReviews(StreamJob):
    """Joins each posting to its reviews within ``window`` of the start of the posting date.

    ``lateness`` is the additional watermark delay for out-of-order rows. The join key is salted to
    spread each posting's reviews across ``salts`` tasks. Only postings dated in ``yyyy-MM-dd``
    format are included, and each ``row_id`` and ``review_id`` must arrive exactly once. Start the
    job with the stream returned by ``events``.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        window: dt.timedelta = dt.timedelta(days=30),
        lateness: dt.timedelta = dt.timedelta(days=14),
        salts: int = 4,
    ):
        super().__init__(spark, folder)
        self._window = window
        self._lateness = lateness
        self._salts = salts
        self.matches = BatchLog(spark, f"{folder}/matches", _PAIR_SCHEMA)
        self._arrivals = BatchLog(
            spark, f"{folder}/arrivals", f"kind string, {_PAIR_SCHEMA}, is_late boolean"
        )
        self._progress = BatchLog(
            spark, f"{folder}/progress", "posted bigint, reviewed bigint"
        )

    def _in_window(self) -> Column:
        elapsed_micros = _to_epoch_micros("reviewed_at") - _to_epoch_micros("posted_at")
        return elapsed_micros.between(0, self._window // _MICROSECOND)

    def _watermarked(self, df: DataFrame, time_column: str) -> DataFrame:
        with_event_time = df.withColumn(
            "event_time", F.timestamp_micros(_to_epoch_micros(time_column))
        )
        return with_event_time.withWatermark(
            "event_time", f"{self._lateness // _MICROSECOND} microseconds"
        )

    def events(self, listings: DataFrame, reviews: DataFrame) -> DataFrame:
        """Union both streams with their join output, setting ``kind`` to posting, review or match."""
        posted_at = parse_date("posted_date").cast("timestamp_ntz").alias("posted_at")
        postings = listings.select("row_id", posted_at).dropna()
        reviews = reviews.select(_REVIEW_COLUMNS).dropna(
            subset=["row_id", "reviewed_at"]
        )

        all_salts = F.explode(F.sequence(F.lit(0), F.lit(self._salts - 1)))
        salted_postings = self._watermarked(
            postings.withColumn("salt", all_salts), "posted_at"
        )
        review_salt = F.pmod(F.hash("review_id"), self._salts)
        salted_reviews = self._watermarked(
            reviews.withColumn("salt", review_salt), "reviewed_at"
        )
        # Spark evicts state by this range. Days follow the session time zone, hence the extra day.
        window_start = F.col("posting.event_time")
        padded_window = F.lit(self._window + dt.timedelta(days=1))
        in_window = (
            F.col("review.event_time").between(
                window_start, window_start + padded_window
            )
            & self._in_window()
        )
        key_conditions = [
            F.col(f"posting.{key}") == F.col(f"review.{key}")
            for key in ("row_id", "salt")
        ]
        joined = salted_postings.alias("posting").join(
            salted_reviews.alias("review"), [*key_conditions, in_window]
        )

        events = joined.select(
            F.lit("match").alias("kind"), "posting.row_id", *_PAIR_COLUMNS[1:]
        )
        for kind, df in (("posting", postings), ("review", reviews)):
            input_events = df.withColumn("kind", F.lit(kind))
            events = events.unionByName(input_events, allowMissingColumns=True)
        return events

    def _newest_times(self, max_batch_id: int | None = None) -> tuple[int, int]:
        """Return the latest posting and review times as of a batch; watermarks start at the epoch."""
        latest_batch = self._progress.newest(max_batch_id)
        return (
            tuple(self._progress.read(latest_batch).first()) if latest_batch else (0, 0)
        )

    def _horizon(self, max_event_times: tuple[int, int]) -> int:
        """Return an upper bound on Spark's watermark, which tracks the slower stream."""
        return max(min(max_event_times) - self._lateness // _MICROSECOND, 0)

    def _store(self, events: DataFrame, batch_id: int) -> None:
        events = materialize(events)
        is_match = F.col("kind") == "match"
        prev_max_times = self._newest_times(batch_id - 1)
        time_columns = ("posted_at", "reviewed_at")
        is_late = F.coalesce(*map(_to_epoch_micros, time_columns)) <= self._horizon(
            prev_max_times
        )
        self.matches.append(batch_id, events.filter(is_match).select(_PAIR_COLUMNS))
        self._arrivals.append(
            batch_id, events.filter(~is_match).withColumn("is_late", is_late)
        )
        max_times = (
            F.greatest(F.max(_to_epoch_micros(name)), F.lit(prev_max))
            for name, prev_max in zip(time_columns, prev_max_times)
        )
        self._progress.append(
            batch_id, events.agg(*max_times).toDF("posted", "reviewed")
        )

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        return stream.writeStream.foreachBatch(self._store)

    def start(
        self, stream: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start the query with one state store per partition, unless its checkpoint uses four."""
        provider = self.spark.conf.get(f"{_STATE_STORE_PREFIX}.providerClass", None)
        uses_rocksdb = provider is None or provider.endswith(
            ".RocksDBStateStoreProvider"
        )
        with unless_set(self.spark, _JOIN_STATE_SETTINGS if uses_rocksdb else {}):
            return super().start(stream, trigger_interval)

    def catch_up(self, stream: DataFrame) -> None:
        """Process all available input with changelog checkpointing and state row counts disabled."""
        with unless_set(self.spark, _CATCH_UP_SETTINGS):
            super().catch_up(stream)

    def late_rows(self) -> DataFrame:
        """Read the postings and reviews flagged as arriving behind the watermark."""
        input_events = self._arrivals.read(self._progress.batch_ids())
        return input_events.filter(F.col("is_late")).drop("is_late")

    def read(self) -> DataFrame:
        """Return one row per posting-review match, plus unmatched postings with null review columns."""
        batch_ids = self._progress.batch_ids()
        is_late = F.col("is_late")
        input_events = self._arrivals.read(batch_ids)
        stream_matches = self.matches.read(batch_ids)
        postings = input_events.filter(F.col("kind") == "posting")
        reviews = input_events.filter(F.col("kind") == "review")

        def join_within_window(
            postings_df: DataFrame, reviews_df: DataFrame
        ) -> DataFrame:
            joined = postings_df.select(_POSTING_COLUMNS).join(
                reviews_df.select(_REVIEW_COLUMNS), "row_id"
            )
            return joined.filter(self._in_window()).select(_PAIR_COLUMNS)

        late_matches = join_within_window(postings.filter(is_late), reviews).union(
            join_within_window(postings.filter(~is_late), reviews.filter(is_late))
        )
        # The watermark may lag its upper bound, so exclude matches the stream already emitted.
        missed_matches = stored(
            late_matches.join(stream_matches, "review_id", "left_anti")
        )
        matches = stream_matches.unionByName(missed_matches)
        matched_ids = matches.select("row_id").distinct()
        unmatched_postings = postings.select(_POSTING_COLUMNS).join(
            matched_ids, "row_id", "left_anti"
        )
        elapsed_seconds = F.timestamp_diff("SECOND", "posted_at", "reviewed_at")
        result = matches.unionByName(unmatched_postings, allowMissingColumns=True)
        return result.withColumn("seconds_waited", elapsed_seconds)

    def overdue(self) -> DataFrame:
        """Return unmatched postings whose review window and allowed lateness have elapsed."""
        window_end = _to_epoch_micros("posted_at") + self._window // _MICROSECOND
        is_closed = window_end <= self._horizon(self._newest_times())
        return (
            self.read()
            .filter(F.col("review_id").isNull() & is_closed)
            .select(_POSTING_COLUMNS)
        )

    def from_folders(self, listings_dir: str, reviews_dir: str) -> DataFrame:
        """Build the ``events`` stream from Parquet files arriving in the two input directories."""

        def read_stream(input_dir: str, table_name: str) -> DataFrame:
            reader = self.spark.readStream.schema(SCHEMAS[table_name]).options(
                **FILE_OPTIONS
            )
            return reader.parquet(input_dir)

        listings = read_stream(listings_dir, "rental_listings")
        return self.events(listings, read_stream(reviews_dir, "listing_reviews"))


# Entry point that replays tables from a data directory through the job.


def run_stream_posting_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join streamed postings to their reviews within 30 days, restarting between batches."""
    listings = spark.read.parquet(f"{data_dir}/rental_listings.parquet")
    reviews = spark.read.parquet(f"{data_dir}/listing_reviews.parquet")
    job = PostingReviews(spark, new_scratch_path(spark, "posting-reviews"))
    input_dirs = f"{job.folder}/listings", f"{job.folder}/reviews"
    for batch_pair in zip(
        split_into_batches(listings, "row_id", REPLAY_BATCHES),
        split_into_batches(reviews, "review_id", REPLAY_BATCHES),
        strict=True,
    ):
        for batch_df, input_dir in zip(batch_pair, input_dirs):
            batch_df.write.mode("append").parquet(input_dir)
        job.catch_up(job.from_folders(*input_dirs))
    return job.read()
