import datetime as dt
import os

import pytest

from parcelworks.sources.tables import SCHEMAS
from parcelworks.streaming import sales
from parcelworks.streaming.feeds import (
    CompletionTimes,
    CurrentRates,
    DailyStatusCounts,
    DistinctListings,
)
from parcelworks.streaming.job import FILE_OPTIONS, stream_files
from parcelworks.streaming.sales import (
    LiveAreaPrices,
    PriceAlerts,
    ValuationFileIngestion,
)
from tests.helpers import (
    change,
    changes,
    crash_after_writing,
    listings,
    timestamp_at_day,
    physical_plan,
    rows,
    run_command,
    settings,
    table,
    valuations,
    write_files,
)


def run_batches_with_restart(job, *batches):
    """Append each batch to the job's input directory and restart the job to process it."""
    input_dir = f"{job.folder}/inbox"
    for batch_df in batches:
        batch_df.write.mode("append").parquet(input_dir)
        reader = job.spark.readStream.schema(batch_df.schema).options(**FILE_OPTIONS)
        job.catch_up(reader.parquet(input_dir))


def test_file_ingestion_deduplicates_by_file_name_after_crash(
    spark, tmp_path, monkeypatch
):
    def write_and_ingest(area_by_path):
        header = "area_name_en,instance_date,property_type_en,property_sub_type_en,actual_worth\n"
        files = {
            path: f"{header}{area},2020-01-31,Unit,Flat,1"
            for path, area in area_by_path.items()
        }
        job.catch_up(stream_files(spark, write_files(tmp_path / "inbox", files)))

    job = ValuationFileIngestion(spark, str(tmp_path / "job"))
    with crash_after_writing(monkeypatch, "files/snapshots"):
        write_and_ingest({"file_id=9/a.csv": "first", "file_id=10/a.csv": "resent"})
    write_and_ingest(
        {
            "file_id=11/a.csv": "resent",
            "file_id=12/b.csv": "other",
            "c.csv": "one,too many",
        }
    )
    actual = rows(job.read(), "file_name", "area_name_en", by=["file_name"])
    assert actual == [("a.csv", "First"), ("b.csv", "Other")]
    assert job.malformed_records.read().count() == 1


@pytest.mark.parametrize("batch_bytes", [1, 10**9], ids=["many batches", "one batch"])
def test_file_ingestion_keeps_first_file_regardless_of_batch_boundaries(
    spark, tmp_path, batch_bytes
):
    header = "area_name_en,instance_date,property_type_en,property_sub_type_en,actual_worth\n"
    area_by_path = {
        "b/x": "first",
        "a/x": "resent",
        "file_id=2/y": "resent",
        "file_id=1/y": "first",
    }
    for mtime, (path, area) in enumerate(area_by_path.items(), 1_700_000_000):
        input_dir = write_files(
            tmp_path / "inbox", {path: f"{header}{area},2020-01-31,Unit,Flat,1"}
        )
        os.utime(f"{input_dir}/{path}", (mtime, mtime))
    job = ValuationFileIngestion(spark, str(tmp_path / "job"))
    job.catch_up(stream_files(spark, input_dir, batch_bytes))
    assert sorted(rows(job.read(), "file_name", "area_name_en")) == [
        ("x", "First"),
        ("y", "First"),
    ]


def test_file_ingestion_splits_large_files_across_tasks(spark, tmp_path):
    header = "property_id,remarks,instance_date,property_type_en,property_sub_type_en,"
    header += "area_name_en,actual_worth\n"
    lines = [f'{i},"two\nlines",2020-01-31,Unit,Flat,Bay,1\n' for i in range(1, 21)]
    files = {"large [1].csv": header + "".join(lines), "small.csv": header + lines[0]}
    job = ValuationFileIngestion(spark, str(tmp_path / "job"))
    job.catch_up(
        stream_files(spark, write_files(tmp_path / "in", files), large_file_bytes=500)
    )
    columns = ["file_name", "record_no", "property_id"]
    expected = [*(("large [1].csv", i, i) for i in range(1, 21)), ("small.csv", 1, 1)]
    assert rows(job.read(), *columns, by=columns) == expected


def test_file_ingestion_coalesces_small_files_without_broadcasting_them(
    spark, tmp_path, monkeypatch
):
    text = "area_name_en,instance_date,property_type_en,property_sub_type_en,actual_worth\n"
    text += "Bay,2020-01-31,Unit,Flat,1"
    input_dir = write_files(
        tmp_path / "inbox", {f"{number}.csv": text for number in range(400)}
    )
    original_materialize = sales.materialize
    partition_counts = []
    plans = []

    def materialize_spy(df):
        materialized_df = original_materialize(df)
        partition_counts.append(materialized_df.rdd.getNumPartitions())
        plans.append(physical_plan(df))
        return materialized_df

    monkeypatch.setattr(sales, "materialize", materialize_spy)
    job = ValuationFileIngestion(spark, str(tmp_path / "job"))
    job.catch_up(stream_files(spark, input_dir))
    assert job.read().count() == 400
    assert max(partition_counts) <= 2 * spark.sparkContext.defaultParallelism
    assert "content" in plans[-1] and "Broadcast" not in plans[-1]


def test_file_ingestion_reports_unread_files_once_across_restarts(
    spark, tmp_path, monkeypatch
):
    text = "area_name_en,instance_date,property_type_en,property_sub_type_en,actual_worth\n"
    text += "Bay,2020-01-31,Unit,Flat,1"
    input_dir = tmp_path / "inbox"
    job_dir = tmp_path / "job"

    def write_and_ingest(files):
        run_command(
            spark,
            "stream",
            write_files(input_dir, files),
            job_dir,
            "--job",
            "valuation-files",
        )

    with crash_after_writing(monkeypatch, "unread_files"):
        write_and_ingest(
            {"a.csv": text, "_b.csv": text, "c.csv": text.replace(",", ";")}
        )
    write_and_ingest({"d.csv": text})
    write_and_ingest({"may/.e.csv": text})
    job = ValuationFileIngestion(spark, str(job_dir))
    unread = [
        (path.rpartition("/inbox/")[2], reason)
        for path, reason in rows(job.unread_files())
    ]
    assert sorted(unread) == [
        ("_b.csv", "hidden_name"),
        ("c.csv", "no_known_column"),
        ("may/.e.csv", "hidden_name"),
    ]
    assert sorted(rows(job.read(), "file_name")) == ["a.csv", "d.csv"]


def test_batch_replay_after_crash_is_idempotent(spark, tmp_path, monkeypatch):
    job = LiveAreaPrices(spark, str(tmp_path))
    with crash_after_writing(monkeypatch, "snapshots"):
        run_batches_with_restart(job, valuations(spark, {"actual_worth": 3.67}))
    run_batches_with_restart(job, valuations(spark, {"actual_worth": 7.34}))
    assert rows(job.read()) == [(2020, "Marina", 2, 1.5)]


def test_reposted_listings_are_deduplicated_after_restart(spark, tmp_path):
    job = DistinctListings(spark, str(tmp_path))
    repost = {"beds": None, "latitude": -0.0, "posted_date": "2025-01-01"}
    run_batches_with_restart(
        job,
        listings(spark, {"beds": None, "latitude": 0.0}),
        listings(spark, repost, {}),
    )
    assert rows(job.read(), "beds", by=["beds"]) == [None, 2]


def test_older_download_does_not_overwrite_newer_rate(spark, tmp_path):
    obs_date = dt.date(2020, 1, 1)
    newer = ("A", obs_date, None, timestamp_at_day(2))
    older = ("A", obs_date, 1.5, timestamp_at_day(1))
    job = CurrentRates(spark, str(tmp_path))
    run_batches_with_restart(
        job,
        *(table(spark, SCHEMAS["fx_observations"], [row]) for row in (newer, older)),
    )
    assert rows(job.read()) == [newer]


def test_daily_counts_use_event_date_for_late_changes_and_ignore_duplicates(
    spark, tmp_path
):
    job = DailyStatusCounts(spark, str(tmp_path))
    run_batches_with_restart(
        job, changes(spark, change(1, 80)), changes(spark, change(1, 80), change(2, 0))
    )
    actual = rows(job.read(), "change_date", "changes", by=["change_date"])
    assert actual == [(timestamp_at_day(0).date(), 1), (timestamp_at_day(80).date(), 1)]


def test_late_entry_event_matches_previously_ignored_completion(spark, tmp_path):
    job = CompletionTimes(spark, str(tmp_path))
    entered = {"row_status_code": "entered"}
    run_batches_with_restart(
        job, changes(spark, change(1, 30), change(2, 40, **entered), change(3, 71))
    )
    assert rows(job.read()) == [(1, timestamp_at_day(40), None, None)]
    run_batches_with_restart(job, changes(spark, change(4, 0, **entered)))
    assert rows(job.read()) == [
        (1, timestamp_at_day(0), timestamp_at_day(30), 30 * 86_400)
    ]


def test_redelivered_change_alerts_exactly_once_after_crash(spark, tmp_path):
    schema = (
        "year int, area_name_en string, property_sub_type_en string, benchmark double"
    )
    job = PriceAlerts(
        spark, str(tmp_path), table(spark, schema, [(2020, "Marina", "Flat", 100.0)])
    )
    overpriced_change = change(1, 0, actual_area=500.0)
    unmatched_change = change(3, 0, actual_area=1.0, area_name_en="Elsewhere")
    run_batches_with_restart(job, changes(spark, overpriced_change, change(2, 0)))
    # Simulate a crash after the alerts are written but before the checkpoint commit.
    for name in ("0", ".0.crc"):
        (tmp_path / "checkpoint/commits" / name).unlink()
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        run_batches_with_restart(
            job, changes(spark, overpriced_change, unmatched_change)
        )
    assert rows(job.read(), "change_id", "price_ratio") == [(1, 2.0)]


def test_job_leaves_session_conf_unchanged(spark, tmp_path):
    conf_before = spark.conf.getAll
    run_batches_with_restart(
        CurrentRates(spark, str(tmp_path)), table(spark, SCHEMAS["fx_observations"], [])
    )
    assert spark.conf.getAll == conf_before
