"""Test helpers and small DataFrame builders whose rows specify only overrides of the defaults."""

import csv
import datetime as dt
import uuid
from contextlib import contextmanager
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from parcelworks import cli
from parcelworks.sources.batch_tables import BatchLog
from parcelworks.sources.tables import SCHEMAS

DEFAULT_VALUATION = {
    "procedure_number": 1,
    "property_id": 1,
    "instance_date": "2020-01-31",
    "row_status_code": "COMPLETED",
    "property_type_en": "Unit",
    "property_sub_type_en": "Flat",
    "area_name_en": "Marina",
    "actual_worth": 367_000.0,
    "actual_area": 1000.0,
}
DEFAULT_LISTING = {
    "address": "Tower 1",
    "rent": 110_100.0,
    "beds": 2,
    "baths": 2,
    "type": "Apartment",
    "area_in_sqft": 1000.0,
    "rent_per_sqft": 110.1,
    "rent_category": "Medium",
    "frequency": "Yearly",
    "furnishing": "Furnished",
    "purpose": "For Rent",
    "posted_date": "2024-01-01",
    "age_of_listing_in_days": 10,
    "location": "Marina",
    "city": "Dubai",
    "latitude": 25.0,
    "longitude": 55.0,
}


def table(spark, ddl, rows):
    """Create a DataFrame from tuples or dicts, using Arrow so reading it needs no Python worker."""
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema), ddl)


def valuations(spark, *rows):
    records = [
        {"row_id": i, **DEFAULT_VALUATION, **row} for i, row in enumerate(rows, 1)
    ]
    return table(spark, SCHEMAS["valuations"], records)


def listings(spark, *rows):
    records = [{"row_id": i, **DEFAULT_LISTING, **row} for i, row in enumerate(rows, 1)]
    return table(spark, SCHEMAS["rental_listings"], records)


def timestamp_at_day(day):
    return dt.datetime(2025, 6, 1) + dt.timedelta(days=day)


def change(change_id, day, **overrides):
    metadata = {
        "change_id": change_id,
        "changed_at": timestamp_at_day(day),
        "change_type": "upsert",
    }
    return {**metadata, **DEFAULT_VALUATION, **overrides}


def changes(spark, *rows):
    return table(spark, SCHEMAS["valuation_changes"], rows)


def reviews(spark, *rows):
    return table(spark, SCHEMAS["listing_reviews"], rows)


def rows(df, *columns, by=()):
    """Collect the columns as tuples, or a single column as scalars, optionally sorted by ``by``."""
    sorted_df = df.orderBy(*by) if by else df
    collected = (sorted_df.select(*columns) if columns else sorted_df).collect()
    return [row[0] if len(columns) == 1 else tuple(row) for row in collected]


def collect_sorted_by_id(df, *columns):
    return rows(df, *columns, by=["row_id"])


def write_files(folder, files):
    for name, text in files.items():
        path = folder / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(text.encode())
    return str(folder)


def read_files_recursively(folder):
    file_paths = (path for path in folder.rglob("*") if path.is_file())
    return {str(path.relative_to(folder)): path.read_bytes() for path in file_paths}


def run_command(spark, *argv):
    args = cli.build_parser().parse_args([str(arg) for arg in argv])
    args.run(spark, args)


def read_csv_parts(folder):
    """Read CSV part files with Python's ``csv`` module; return the header and the records."""
    headers, records = set(), []
    for part in sorted(Path(folder).glob("part-*.csv")):
        with part.open(newline="", encoding="utf-8") as file:
            header, *body = csv.reader(file)
        headers.add(tuple(header))
        records += body
    (header,) = headers
    return list(header), records


@contextmanager
def settings(spark, values):
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def crash_after_writing(monkeypatch, folder_name):
    """Fail a micro-batch after it writes to a table but before the stream commits it."""
    original_append = BatchLog.append

    def append_and_fail(log, batch_id, batch_df):
        original_append(log, batch_id, batch_df)
        if log.path.endswith(folder_name):
            raise OSError("made-up failure for the test")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made-up"
    ):
        patch.setattr(BatchLog, "append", append_and_fail)
        yield


def physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def task_counts(spark):
    """Yield a list that is filled on exit with the task count of each stage the block submitted."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    counts = []
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield counts
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    for job_id in sorted(tracker.getJobIdsForGroup(job_group)):
        stages = map(tracker.getStageInfo, tracker.getJobInfo(job_id).stageIds)
        counts += [stage.numTasks for stage in stages if stage]
