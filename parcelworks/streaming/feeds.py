"""Streaming jobs for registry changes, exchange rates and rental listings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from parcelworks.changes.register import status_after_change, is_valid_change
from parcelworks.currencies import AED_PER_USD
from parcelworks.functions import positive_finite_or_null
from parcelworks.operators.frames import map_columns, null_nans
from parcelworks.rentals.cleaning import DEFAULT_RULES, RentalRules, city_rentals
from parcelworks.sources.batch_tables import RANGE_WIDTH, KeyedTable
from parcelworks.sources.tables import SCHEMAS
from parcelworks.streaming.job import REPLAY_BATCHES, AggregateTable, StreamJob
from parcelworks.workspace import materialize, new_scratch_path

# Streaming aggregations over the registry's change feed.


class DailyStatusCounts(StreamJob):
    """Counts deduplicated changes and sums their USD value by event date and status."""

    def __init__(
        self, spark: SparkSession, folder: str, aed_per_usd: float = AED_PER_USD
    ):
        super().__init__(spark, folder)
        self._aed_per_usd = aed_per_usd
        self._counts = AggregateTable(
            spark,
            f"{folder}/daily_counts",
            "change_date date, status string, changes bigint, total_worth double",
            key=["change_date", "status"],
        )

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        changes = stream.filter(is_valid_change()).select(
            "change_id",
            F.col("changed_at").cast("date").alias("change_date"),
            status_after_change().alias("status"),
            (positive_finite_or_null("actual_worth") / self._aed_per_usd).alias(
                "worth"
            ),
        )
        grouped_changes = changes.dropDuplicates(["change_id"]).groupBy(
            "change_date", "status"
        )
        return self._counts.follow(
            grouped_changes.agg(
                F.count("*").alias("changes"), F.sum("worth").alias("total_worth")
            )
        )

    def read(self) -> DataFrame:
        return self._counts.read()


def completion_times(milestones: DataFrame, limit_days: int) -> DataFrame:
    """Compute each procedure's time from first entry to first completion within ``limit_days``."""
    changed_at = F.col("changed_at")
    status = F.col("status")
    entries = milestones.filter(status == "ENTERED").groupBy("procedure_number")
    entered_at = F.col("entered_at")
    within_limit = changed_at.between(
        entered_at, entered_at + F.make_dt_interval(F.lit(limit_days))
    )
    # Materialize the entries so AQE can split partitions skewed by a procedure with many changes.
    return (
        milestones.join(
            materialize(entries.agg(F.min(changed_at).alias("entered_at"))),
            "procedure_number",
        )
        .groupBy("procedure_number", "entered_at")
        .agg(
            F.min(F.when((status == "COMPLETED") & within_limit, changed_at)).alias(
                "completed_at"
            )
        )
        .withColumn("seconds_taken", (F.col("completed_at") - entered_at).cast("long"))
    )


class CompletionTimes(StreamJob):
    """Tracks each valuation's time from entry to completion, if completed within ``limit_days``.

    A late-arriving entry can make any previously received completion the correct match. All entries
    and completions are therefore stored in a table, since a per-procedure state value could grow
    without bound. Each micro-batch looks up and recomputes only the procedures it contains.
    """

    def __init__(self, spark: SparkSession, folder: str, limit_days: int = 30):
        super().__init__(spark, folder)
        self._limit_days = limit_days
        self._milestones = KeyedTable(
            spark,
            f"{folder}/milestones",
            "procedure_number bigint, status string, changed_at timestamp_ntz",
            key=["procedure_number", "status", "changed_at"],
            version=["changed_at"],
            range_width=RANGE_WIDTH,
        )
        self._times = KeyedTable(
            spark,
            f"{folder}/completion_times",
            "procedure_number bigint, entered_at timestamp_ntz, completed_at timestamp_ntz, "
            "seconds_taken bigint, batch_id bigint",
            key=["procedure_number"],
            version=["batch_id"],
        )

    def _update(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_df = materialize(batch_df)
        existing_milestones = self._milestones.lookup(
            batch_df.select("procedure_number"), upto=batch_id - 1
        )
        self._milestones.upsert(batch_id, batch_df)
        milestones = batch_df.union(existing_milestones)
        durations = completion_times(milestones, self._limit_days)
        self._times.upsert(
            batch_id, durations.withColumn("batch_id", F.lit(batch_id).cast("long"))
        )

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        milestones = (
            stream.filter(is_valid_change())
            .select(
                "procedure_number", status_after_change().alias("status"), "changed_at"
            )
            .filter(F.col("status").isin("ENTERED", "COMPLETED"))
        )
        return milestones.writeStream.foreachBatch(self._update)

    def read(self) -> DataFrame:
        return self._times.read().drop("batch_id")


# Streaming upserts of exchange rates.


class CurrentRates(StreamJob):
    """Upserts the most recently fetched rate per series and date, regardless of arrival order."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._rates = KeyedTable(
            spark,
            f"{folder}/rates",
            SCHEMAS["fx_observations"],
            key=["series_id", "obs_date"],
            version=["fetched_at"],
        )

    def _merge(self, batch_df: DataFrame, batch_id: int) -> None:
        self._rates.upsert(batch_id, batch_df)

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        return null_nans(stream).writeStream.foreachBatch(self._merge)

    def read(self) -> DataFrame:
        return self._rates.read()


# Streaming deduplication of rental listings.


class DistinctListings(StreamJob):
    """Appends deduplicated listings in the target city that meet the minimum rent, in USD."""

    def __init__(
        self, spark: SparkSession, folder: str, rules: RentalRules = DEFAULT_RULES
    ):
        super().__init__(spark, folder)
        self._rules = rules

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        rules = self._rules
        listings = (
            city_rentals(stream, rules)
            .filter(rules.reaches_floor())
            .drop(*rules.order_by)
        )
        # The state store compares keys by bytes, so add zero to normalize -0.0 to 0.0.
        double_columns = [name for name, dtype in listings.dtypes if dtype == "double"]
        deduplicated = map_columns(
            listings, double_columns, lambda column: column + 0.0
        ).dropDuplicates()
        return deduplicated.writeStream.format("parquet").option(
            "path", f"{self.folder}/listings"
        )

    def read(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/listings")


# Entry points that replay tables from a data directory through the jobs.


def run_stream_distinct_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the target city's mid-range and luxury listings, deduplicating repostings."""
    listings = spark.read.parquet(f"{data_dir}/rental_listings.parquet")
    job = DistinctListings(spark, new_scratch_path(spark, "distinct-listings"))
    return job.replay(listings, SCHEMAS["rental_listings"], "row_id", REPLAY_BATCHES)


def run_stream_fx_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert exchange rate revisions as they arrive and return the current rates."""
    observations = spark.read.parquet(f"{data_dir}/fx_observations.parquet")
    job = CurrentRates(spark, new_scratch_path(spark, "current-rates"))
    return job.replay(
        observations, SCHEMAS["fx_observations"], "fetched_at", REPLAY_BATCHES
    )


def run_stream_daily_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count registry changes by event date and status, handling late and duplicate events."""
    changes = spark.read.parquet(f"{data_dir}/valuation_changes.parquet")
    job = DailyStatusCounts(spark, new_scratch_path(spark, "status-counts"))
    return job.replay(
        changes, SCHEMAS["valuation_changes"], "change_id", REPLAY_BATCHES
    )


def run_stream_completion_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valuation's entry-to-completion time, or null if not completed within 30 days."""
    changes = spark.read.parquet(f"{data_dir}/valuation_changes.parquet")
    job = CompletionTimes(spark, new_scratch_path(spark, "completion-times"))
    return job.replay(
        changes, SCHEMAS["valuation_changes"], "change_id", REPLAY_BATCHES
    )
