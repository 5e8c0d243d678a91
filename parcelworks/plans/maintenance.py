"""Simulate table maintenance to verify a file system's consistency guarantees.

A saved copy of the listings is filtered in place to one city's listings at or above the minimum
rent, with one injected write failure. After each stage, a new session reads back the table state.
"""

import logging
from collections.abc import Iterator

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelworks.operators.frames import create_small_dataframe
from parcelworks.rentals.cleaning import (
    DEFAULT_RULES,
    RENTALS_TABLE,
    RentalRules,
    convert_listings_to_usd,
)
from parcelworks.sources.saved_tables import SavedTables
from parcelworks.workspace import new_scratch_path

logger = logging.getLogger(__name__)

REMOVED_TABLE = "removed_rentals"

_TABLE_STATE_SCHEMA = "stage_no int, table_name string, present boolean, row_count bigint, avg_rent double"
_SIMULATED_FAILURE_MESSAGE = "rehearsed write failure"


def _stages(
    tables: SavedTables, listings: DataFrame, rules: RentalRules
) -> Iterator[str]:
    """Run the maintenance stages one at a time, yielding a description after each."""
    tables.replace(RENTALS_TABLE, convert_listings_to_usd(listings, rules))
    yield "saved the listings of all cities"

    other_cities_predicate = f"city NOT IN ({', '.join('?' * len(rules.cities))})"
    tables.delete(
        RENTALS_TABLE, other_cities_predicate, rules.cities, save_as=REMOVED_TABLE
    )
    yield "moved other cities' listings to a table of their own"

    failing_expr = F.raise_error(_SIMULATED_FAILURE_MESSAGE).cast("double")
    try:
        tables.replace(
            RENTALS_TABLE, tables.read(RENTALS_TABLE).withColumn("rent", failing_expr)
        )
    except (PySparkException, Py4JJavaError) as exc:
        if _SIMULATED_FAILURE_MESSAGE not in str(exc):
            raise
    yield "tried a replacement that cannot be written"

    min_rent_query = f"SELECT * FROM {RENTALS_TABLE} WHERE rent >= ?"
    tables.replace_with(RENTALS_TABLE, min_rent_query, [rules.min_rent])
    yield "replaced the table by its own listings above the floor"

    tables.drop(REMOVED_TABLE)
    yield "dropped the other cities' listings"


def _get_table_state(
    tables: SavedTables, table_name: str
) -> tuple[bool, int | None, float | None]:
    if table_name not in tables:
        return False, None, None
    return True, *tables.read(table_name).agg(F.count("*"), F.avg("rent")).first()


def simulate_maintenance(
    listings: DataFrame, output_dir: str, rules: RentalRules = DEFAULT_RULES
) -> DataFrame:
    """Run the five stages in an empty directory and return the state of both tables after each."""
    spark, states = listings.sparkSession, []
    for stage_no, description in enumerate(
        _stages(SavedTables(spark, output_dir), listings, rules), 1
    ):
        logger.info("stage %d: %s", stage_no, description)
        reloaded_tables = SavedTables(spark.newSession(), output_dir)
        for table_name in (RENTALS_TABLE, REMOVED_TABLE):
            states.append(
                (stage_no, table_name, *_get_table_state(reloaded_tables, table_name))
            )
    return create_small_dataframe(spark, _TABLE_STATE_SCHEMA, states)


# Job entry points that read their input tables from a data directory.


def run_stored_table_maintenance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the state of two rental tables after a delete, failed write, overwrite and drop."""
    listings = spark.read.parquet(f"{data_dir}/rental_listings.parquet")
    return simulate_maintenance(listings, new_scratch_path(spark, "maintenance"))
