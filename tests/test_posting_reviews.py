import datetime as dt

import pytest

from parcelworks.streaming.reviews import PostingReviews
from tests.helpers import (
    crash_after_writing,
    listings,
    reviews,
    rows,
    run_command,
    settings,
)

BASE_TIMESTAMP = dt.datetime(2024, 1, 1)
MICROSECOND = dt.timedelta(microseconds=1)
JOIN_STATE_V2_CONF = {"spark.sql.streaming.join.stateFormatVersion": "2"}
HDFS_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
    )
}


def day(offset):
    return BASE_TIMESTAMP + dt.timedelta(days=offset)


def write_input_batch(job, posting_days, review_events):
    """Append postings ``{row_id: day}`` and reviews ``(review_id, row_id, time)`` to the inputs."""
    input_dirs = f"{job.folder}/listings", f"{job.folder}/reviews"
    posting_rows = (
        {"row_id": i, "posted_date": f"{day(n):%Y-%m-%d}"}
        for i, n in posting_days.items()
    )
    review_rows = ((*review, "genuine") for review in review_events)
    batches = listings(job.spark, *posting_rows), reviews(job.spark, *review_rows)
    for batch_df, input_dir in zip(batches, input_dirs):
        batch_df.write.mode("append").parquet(input_dir)
    return input_dirs


def run_batch_and_count_state_rows(job, posting_days, review_events):
    """Write an input batch, restart the job and return the number of rows in the join state."""
    query = job.start(
        job.from_folders(*write_input_batch(job, posting_days, review_events))
    )
    query.awaitTermination()
    return query.lastProgress.stateOperators[0].numRowsTotal


def pairs(df):
    return rows(df, "row_id", "review_id", by=["row_id", "review_id"])


@pytest.fixture
def job(spark, tmp_path):
    return PostingReviews(spark, str(tmp_path), lateness=dt.timedelta(days=5), salts=2)


def test_join_window_bounds_are_inclusive_regardless_of_session_time_zone(
    spark, tmp_path
):
    # Daylight saving time starts in Europe/Paris during this 30-day window.
    start, end = day(70), day(100)
    timestamps = [start - MICROSECOND, start, end - MICROSECOND, end, end + MICROSECOND]
    job = PostingReviews(spark, str(tmp_path))
    with settings(spark, {"spark.sql.session.timeZone": "Europe/Paris"}):
        review_events = [
            (9, None, day(71)),
            *((i, 1, ts) for i, ts in enumerate(timestamps)),
        ]
        run_command(
            spark,
            "match-reviews",
            *write_input_batch(job, {1: 70, 2: 70}, review_events),
            job.folder,
        )
        actual = rows(
            job.read(), "row_id", "review_id", "seconds_waited", by=["review_id"]
        )
    assert actual == [
        (2, None, None),
        (1, 1, 0),
        (1, 2, 30 * 86_400 - 1),
        (1, 3, 30 * 86_400),
    ]
    assert pairs(job.matches.read()) == [(1, 1), (1, 2), (1, 3)]


def test_state_is_evicted_and_late_rows_are_stored_separately_but_included_on_read(job):
    assert (
        run_batch_and_count_state_rows(
            job, {1: 0, 2: 0, 3: 0}, [(10, 1, day(1)), (11, 4, day(2))]
        )
        == 3 * 2 + 2
    )
    assert (
        run_batch_and_count_state_rows(
            job, {5: 200}, [(12, 5, day(201)), (13, 6, day(202))]
        )
        == 2 + 2
    )
    assert sorted(rows(job.overdue(), "row_id")) == [2, 3]

    assert (
        run_batch_and_count_state_rows(
            job, {4: 1, 6: 199, 7: 200}, [(14, 2, day(3)), (15, 4, day(4))]
        )
        == 3 * 2 + 2
    )
    assert pairs(job.matches.read()) == [(1, 10), (5, 12), (6, 13)]
    assert pairs(job.late_rows()) == [(2, 14), (4, None), (4, 15)]
    expected = [
        (1, 10),
        (2, 14),
        (3, None),
        (4, 11),
        (4, 15),
        (5, 12),
        (6, 13),
        (7, None),
    ]
    assert pairs(job.read()) == expected and rows(job.overdue(), "row_id") == [3]


@pytest.mark.parametrize("last_written", ["matches", "progress"])
def test_crash_recovery_does_not_lose_or_duplicate_rows(job, monkeypatch, last_written):
    with crash_after_writing(monkeypatch, last_written):
        run_batch_and_count_state_rows(
            job, {1: 0, 2: 0}, [(10, 1, day(1)), (11, 3, day(1))]
        )
    run_batch_and_count_state_rows(job, {3: 1}, [(12, 1, day(2))])
    assert pairs(job.matches.read()) == [(1, 10), (1, 12), (3, 11)]
    assert pairs(job.read()) == [(1, 10), (1, 12), (2, None), (3, 11)]


@pytest.mark.parametrize(
    ("at_first", "stores"),
    [({}, 1), (JOIN_STATE_V2_CONF, 4), (HDFS_STATE_STORE_CONF, 4)],
    ids=["default", "older checkpoint", "other store"],
)
def test_state_stores_per_partition_follow_initial_checkpoint_config(
    job, at_first, stores
):
    with settings(job.spark, at_first):
        run_batch_and_count_state_rows(job, {1: 0, 2: 0}, [])
    query = job.start(job.from_folders(*write_input_batch(job, {}, [(10, 1, day(1))])))
    query.awaitTermination()
    join_metrics = query.lastProgress.stateOperators[0]
    assert (
        join_metrics.numStateStoreInstances
        == stores * join_metrics.numShufflePartitions
    )
    assert pairs(job.matches.read()) == [(1, 10)]


def test_catch_up_writes_no_changelog_and_can_alternate_with_regular_runs(
    job, tmp_path
):
    review_events = [(10, None, day(1)), (11, 3, day(1)), (11, 3, day(1))]
    job.catch_up(
        job.from_folders(*write_input_batch(job, {1: 0, None: 0}, review_events))
    )
    state_suffixes = {
        path.suffix for path in (tmp_path / "checkpoint/state").rglob("*")
    }
    assert ".zip" in state_suffixes and ".changelog" not in state_suffixes

    assert run_batch_and_count_state_rows(job, {2: 1}, []) == 2 * 2 + 2
    job.catch_up(job.from_folders(*write_input_batch(job, {3: 1}, [(12, 2, day(2))])))
    assert pairs(job.matches.read()) == [(2, 12), (3, 11), (3, 11)]
    assert pairs(job.read()) == [(1, None), (2, 12), (3, 11), (3, 11)]
