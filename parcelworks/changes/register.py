"""Apply the registry's change feed: register upserts, status history, price summary, backfills."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from parcelworks.functions import is_finite, strip
from parcelworks.operators.frames import null_nans, split_into_batches
from parcelworks.operators.ordering import with_group_positions
from parcelworks.sales.cleaning import (
    ISO_DATE_RULES,
    SalesRules,
    prepare_dated_sales,
    require_date_format,
)
from parcelworks.sales.prices import PEER_GROUP_KEYS
from parcelworks.sources.batch_tables import RANGE_WIDTH, BatchLog, KeyedTable
from parcelworks.sources.outputs import replace_table
from parcelworks.sources.tables import SCHEMAS
from parcelworks.workspace import materialize, new_scratch_path

# A procedure's changes are applied in this order, regardless of arrival order.
CHANGE_ORDER = ["changed_at", "change_id"]

EXPORT_BATCH_ID = 0
_REGISTER_SCHEMA = f"{SCHEMAS['valuation_changes']}, row_id bigint"

_TOTALS_SCHEMA = (
    "year int, area_name_en string, property_sub_type_en string, "
    "unit double, sales bigint, units decimal(38,16)"
)

_SALES_SCHEMA = (
    "procedure_number bigint, property_id bigint, sale_date date, row_status_code string, "
    "property_type_en string, property_sub_type_en string, area_name_en string, "
    "actual_worth double, actual_area double, remarks string, worth_per_sqft double, year int"
)

NUM_FEED_BATCHES = 3
BACKFILL_YEARS = (2024, 2025)


# Change event expressions and status history.


def is_upsert() -> Column:
    """Return whether a change is an upsert, which contains the full new record."""
    return F.col("change_type") == "upsert"


def is_valid_change() -> Column:
    """Return whether a change is an upsert or delete with a procedure number. Never null."""
    is_known_type = F.col("change_type").isin("upsert", "delete").eqNullSafe(True)
    return is_known_type & F.col("procedure_number").isNotNull()


def status_after_change() -> Column:
    """Return the procedure's status after a valid change is applied."""
    return F.when(is_upsert(), F.upper(strip("row_status_code"))).otherwise("DELETED")


def build_status_history(changes: DataFrame) -> DataFrame:
    """Build an SCD Type 2 status history per procedure, collapsing consecutive equal statuses."""
    key_cols = ["procedure_number"]
    valid_df = changes.filter(is_valid_change())
    events = valid_df.select(
        *key_cols, *CHANGE_ORDER, status_after_change().alias("status")
    ).distinct()
    is_transition = F.col("previous").isNull() | ~F.col("status").eqNullSafe(
        F.col("previous.status")
    )
    transitions = (
        with_group_positions(
            materialize(events), key_cols, CHANGE_ORDER, neighbours=["status"]
        )
        .filter(is_transition)
        .select(
            *key_cols,
            "status",
            "changed_at",
            F.col("position").alias("change_no"),
            (F.col("group_size") + 1).alias("end_no"),
        )
    )
    versions = with_group_positions(
        materialize(transitions),
        key_cols,
        ["change_no"],
        neighbours=["changed_at", "change_no"],
    )
    return versions.select(
        *key_cols,
        F.col("position").cast("int").alias("version_no"),
        "status",
        F.col("changed_at").alias("valid_from"),
        F.col("following.changed_at").alias("valid_to"),
        (F.coalesce("following.change_no", "end_no") - F.col("change_no")).alias(
            "changes"
        ),
    )


# Current state of each valuation: the initial export merged with the change feed.


def _filter_valid_changes(changes: DataFrame) -> DataFrame:
    return changes.filter(is_valid_change()).to(StructType.fromDDL(_REGISTER_SCHEMA))


def _get_active_records(latest_df: DataFrame) -> DataFrame:
    active_df = null_nans(latest_df.filter(is_upsert())).withColumn(
        "last_change_id", F.col("change_id")
    )
    return active_df.drop(*CHANGE_ORDER, "change_type", "row_id")


class ValuationRegister:
    """Current-state table with one row per procedure, stored under ``base_dir``.

    Deletes are retained as tombstones, so an older, late-arriving upsert cannot restore the
    record. Exported rows have no change timestamp and are superseded by any change.
    If ``range_width`` is set, ``effect_of`` reads only the key ranges affected by a batch.
    """

    def __init__(
        self, spark: SparkSession, base_dir: str, *, range_width: int | None = None
    ):
        self._table = KeyedTable(
            spark,
            f"{base_dir}/valuations",
            _REGISTER_SCHEMA,
            key=["procedure_number"],
            version=[*CHANGE_ORDER, "row_id"],
            range_width=range_width,
        )
        self.invalid_changes = BatchLog(
            spark, f"{base_dir}/invalid_changes", SCHEMAS["valuation_changes"]
        )

    def load_export(self, valuations: DataFrame) -> None:
        """Initialise the table with each procedure's last exported row. No-op if already loaded."""
        keyed_df = valuations.filter(F.col("procedure_number").isNotNull())
        upserts = keyed_df.withColumn("change_type", F.lit("upsert"))
        self._table.upsert(
            EXPORT_BATCH_ID, upserts.to(StructType.fromDDL(_REGISTER_SCHEMA))
        )

    def apply(self, batch_id: int, changes: DataFrame) -> None:
        """Merge a batch of changes idempotently. Batch IDs increase from 1."""
        if batch_id <= EXPORT_BATCH_ID:
            raise ValueError("batches of changes are numbered from 1")
        self.invalid_changes.append(batch_id, changes.filter(~is_valid_change()))
        self._table.upsert(batch_id, _filter_valid_changes(changes))

    def last_batch(self) -> int:
        """Return the latest merged batch ID, or -1 before the export is loaded."""
        return self._table.last_batch()

    def current(self, as_of_batch: int | None = None) -> DataFrame:
        """Read the active valuations, optionally as of the given batch (inclusive)."""
        return _get_active_records(self._table.read(as_of_batch))

    def effect_of(self, changes: DataFrame, as_of_batch: int) -> DataFrame:
        """Return the rows ``changes`` retracts (``sign`` -1) and adds (1) after ``as_of_batch``."""
        return _get_active_records(
            self._table.effect_of(_filter_valid_changes(changes), as_of_batch)
        )


# Yearly price summary, updated incrementally from each batch's additions and retractions.
#
# Floating-point addition is not reversible: retracting an extreme price would leave rounding error
# in place of the remaining sum. Each price is therefore stored as a decimal mantissa (``units``)
# and a scale factor (``unit``, a power of 1e9), so retractions cancel exactly.


class PriceSummary:
    """Sales count and average price by year, area and subtype, stored alongside its register.

    ``rules`` must specify a date format so that all batches are parsed consistently.
    """

    def __init__(
        self, spark: SparkSession, base_dir: str, rules: SalesRules = ISO_DATE_RULES
    ):
        self.register = ValuationRegister(spark, base_dir, range_width=RANGE_WIDTH)
        self._rules = require_date_format(rules)
        self._versions = BatchLog(spark, f"{base_dir}/price_summary", _TOTALS_SCHEMA)

    def _bookings(self, valuations: DataFrame, sign: Column) -> DataFrame:
        price = F.col("actual_worth")
        exponent = F.greatest(F.floor(F.log10(F.abs(price)) / 9), F.lit(-34))
        scale_factor = F.when(is_finite(price), F.pow(1e9, exponent)).otherwise(price)
        mantissa = F.when(is_finite(price), price / scale_factor).otherwise(1)
        return prepare_dated_sales(valuations, self._rules).select(
            *PEER_GROUP_KEYS,
            scale_factor.alias("unit"),
            sign.alias("sales"),
            (sign * mantissa).cast("decimal(38,16)").alias("units"),
        )

    def _store(self, batch_id: int, contributions: DataFrame) -> None:
        totals = contributions.groupBy(*PEER_GROUP_KEYS, "unit").agg(
            F.sum("sales").alias("sales"), F.sum("units").alias("units")
        )
        self._versions.append(batch_id, totals.filter(F.col("sales") > 0))

    def load_export(self, valuations: DataFrame) -> None:
        """Initialise the register and summary from the export. No-op if already loaded."""
        self.register.load_export(valuations)
        self._store(
            EXPORT_BATCH_ID,
            self._bookings(self.register.current(EXPORT_BATCH_ID), F.lit(1)),
        )

    def apply(self, batch_id: int, changes: DataFrame) -> None:
        """Apply a batch idempotently, cleaning only the affected procedures."""
        if self._versions.has(batch_id):
            return
        previous_batch_ids = self._versions.newest()
        if not previous_batch_ids:
            raise RuntimeError("load the export before applying changes")
        register_batch_id = self.register.last_batch()
        if register_batch_id not in (previous_batch_ids[-1], batch_id):
            raise RuntimeError(
                f"batch {register_batch_id} was stopped halfway; apply it again first"
            )
        self.register.apply(batch_id, changes)
        deltas = self._bookings(
            self.register.effect_of(changes, previous_batch_ids[-1]), F.col("sign")
        )
        self._store(
            batch_id, self._versions.read(previous_batch_ids[-1:]).union(deltas)
        )

    def read(self) -> DataFrame:
        """Read the summary as of the last complete batch."""
        totals = self._versions.read(self._versions.newest())
        return totals.groupBy(*PEER_GROUP_KEYS).agg(
            F.sum("sales").alias("sales"),
            (F.sum(F.col("unit") * F.col("units")) / F.sum("sales")).alias(
                "average_sales_price"
            ),
        )


# Sales table partitioned by year, with support for backfilling individual partitions.


class SalesByYear:
    """Output of ``sales.cleaning.prepare_dated_sales``, stored in ``<base_dir>/sales_by_year``."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.path = f"{base_dir}/sales_by_year"

    @staticmethod
    def _by_year(sales: DataFrame) -> DataFrame:
        # Rebalance to avoid small files while still splitting skewed years across tasks.
        return sales.to(StructType.fromDDL(_SALES_SCHEMA)).hint("rebalance", "year")

    def create(self, sales: DataFrame) -> None:
        """Create the table, partitioned by year."""
        self._by_year(sales).write.partitionBy("year").parquet(self.path)

    def replace_years(self, sales: DataFrame, years: Collection[int]) -> None:
        """Overwrite the partitions for ``years`` from ``sales``, leaving the others untouched."""
        backfill_df = materialize(
            self._by_year(sales.filter(F.col("year").isin(*years)))
        )
        writer = backfill_df.write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.partitionBy("year").parquet(self.path)
        # Dynamic overwrite skips partitions with no incoming rows, so clear those explicitly.
        written_years = backfill_df.agg(F.collect_set("year")).first()[0]
        empty_df = backfill_df.drop("year").limit(0)
        for year in set(years).difference(written_years):
            empty_df.write.mode("overwrite").parquet(f"{self.path}/year={year:d}")

    def read(self) -> DataFrame:
        """Read the whole table."""
        return self.spark.read.schema(_SALES_SCHEMA).parquet(self.path)

    def summary(self) -> DataFrame:
        """Return the sales count and average price by year and subtype."""
        grouped = self.read().groupBy("year", "property_sub_type_en")
        return grouped.agg(
            F.count("*").alias("sales"),
            F.avg("actual_worth").alias("average_sales_price"),
        )


# Job entry points that read tables from a data directory.


def _replay_change_feed(
    target: ValuationRegister | PriceSummary,
    export: DataFrame,
    change_feed: DataFrame,
    batches: int,
) -> None:
    target.load_export(export)
    for batch_id, changes in enumerate(
        split_into_batches(change_feed, "change_id", batches), start=1
    ):
        target.apply(batch_id, changes)


def run_valuation_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the change feed into the export in batches and return the current valuations."""
    valuations = spark.read.parquet(f"{data_dir}/valuations.parquet")
    changes = spark.read.parquet(f"{data_dir}/valuation_changes.parquet")
    register = ValuationRegister(spark, new_scratch_path(spark, "register"))
    _replay_change_feed(register, valuations, changes, NUM_FEED_BATCHES)
    return register.current()


def run_valuation_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build ``valuation_status_history`` with each procedure's statuses and validity intervals."""
    changes = spark.read.parquet(f"{data_dir}/valuation_changes.parquet")
    history = build_status_history(changes)
    return replace_table(
        history, "valuation_status_history", new_scratch_path(spark, "register")
    )


def run_price_summary_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the yearly price summary incrementally from batches of changes."""
    valuations = spark.read.parquet(f"{data_dir}/valuations.parquet")
    changes = spark.read.parquet(f"{data_dir}/valuation_changes.parquet")
    summary = PriceSummary(spark, new_scratch_path(spark, "register"))
    _replay_change_feed(summary, valuations, changes, NUM_FEED_BATCHES)
    return summary.read()


def run_sales_year_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill 2024 and 2025 with corrections, then summarise sales by year and subtype."""
    valuations = spark.read.parquet(f"{data_dir}/valuations.parquet")
    changes = spark.read.parquet(f"{data_dir}/valuation_changes.parquet")
    scratch_dir = new_scratch_path(spark, "register")
    table = SalesByYear(spark, scratch_dir)
    table.create(prepare_dated_sales(valuations, ISO_DATE_RULES))
    register = ValuationRegister(spark, scratch_dir)
    _replay_change_feed(register, valuations, changes, batches=1)
    table.replace_years(
        prepare_dated_sales(register.current(), ISO_DATE_RULES), BACKFILL_YEARS
    )
    return table.summary()
