import itertools
from math import inf

import pytest

from parcelworks.changes.register import (
    PriceSummary,
    SalesByYear,
    ValuationRegister,
    build_status_history,
)
from parcelworks.sales.cleaning import ISO_DATE_RULES, SalesRules, prepare_dated_sales
from tests.helpers import change, changes, timestamp_at_day, rows, valuations


def test_register_handles_late_replayed_and_invalid_changes(spark, tmp_path):
    export = valuations(spark, *({"procedure_number": n} for n in (1, 2, 3, None)))
    first_batch = changes(
        spark,
        change(1, 5, procedure_number=1, change_type="delete"),
        change(2, 5, procedure_number=2, actual_worth=1.0),
        change(3, 5, procedure_number=3, change_type="merge"),
    )
    second_batch = changes(
        spark,
        change(4, 4, procedure_number=1),
        change(5, 5, procedure_number=2, actual_worth=None),
    )
    for batches in (
        [first_batch],
        [first_batch, second_batch],
        [first_batch, second_batch],
    ):
        register = ValuationRegister(spark, str(tmp_path))
        register.load_export(export)
        for batch_id, batch in enumerate(batches, 1):
            register.apply(batch_id, batch)
    columns = ["procedure_number", "actual_worth", "last_change_id"]
    assert rows(register.current(), *columns, by=columns) == [
        (2, None, 5),
        (3, 367_000, None),
    ]
    assert rows(register.invalid_changes.read(), "change_id") == [3]


def test_deleted_sales_are_fully_retracted_from_the_summary(spark, tmp_path):
    prices = {1: 3.67, 2: 1e300, 3: inf, 4: 1e17}
    export = [
        {"procedure_number": n, "actual_worth": price} for n, price in prices.items()
    ]
    summary = PriceSummary(spark, str(tmp_path))
    summary.load_export(
        valuations(spark, *export, {"procedure_number": 5, "area_name_en": "Old"})
    )
    assert rows(summary.read(), "average_sales_price", by=["area_name_en"]) == [
        inf,
        100_000,
    ]
    batch = changes(
        spark,
        *(change(n, 0, procedure_number=n, change_type="delete") for n in (2, 3, 4)),
        change(5, 0, procedure_number=5, area_name_en="New"),
    )
    # Simulate a crash between the two writes: the batch is in the register but not the summary.
    summary.register.apply(1, batch)
    with pytest.raises(RuntimeError, match="batch 1"):
        summary.apply(2, batch)
    for batch_id in (1, 1, 2):
        summary.apply(batch_id, batch)
    columns = ["area_name_en", "sales", "average_sales_price"]
    assert rows(summary.read(), *columns, by=columns) == [
        ("Marina", 1, 1.0),
        ("New", 1, 100_000),
    ]


def test_summary_requires_an_explicit_date_layout(spark, tmp_path):
    with pytest.raises(ValueError, match="date_layout"):
        PriceSummary(spark, str(tmp_path), SalesRules())


def test_applying_changes_before_initial_load_raises(spark, tmp_path):
    with pytest.raises(RuntimeError, match="export"):
        PriceSummary(spark, str(tmp_path)).apply(1, changes(spark, change(1, 0)))


def test_backfill_overwrites_or_clears_only_target_year_partitions(spark, tmp_path):
    def make_sales(*years):
        records = ({"instance_date": f"{year}-05-05"} for year in years)
        return prepare_dated_sales(valuations(spark, *records), ISO_DATE_RULES)

    def get_2023_file_mtimes():
        return {
            path: path.stat().st_mtime_ns for path in tmp_path.glob("*/year=2023/*")
        }

    table = SalesByYear(spark, str(tmp_path))
    table.create(make_sales(2023, 2024, 2025))
    mtimes_before = get_2023_file_mtimes()
    for corrected_df in itertools.repeat(make_sales(2022, 2023, 2023, 2024, 2024), 2):
        table.replace_years(corrected_df, [2024, 2025])
        assert rows(table.summary(), "year", "sales", by=["year"]) == [
            (2023, 1),
            (2024, 2),
        ]
    assert mtimes_before and get_2023_file_mtimes() == mtimes_before


def test_status_history_uses_event_time_not_arrival_order(spark):
    feed = [
        change(1, 0, row_status_code="entered "),
        change(2, 3, row_status_code=None),
        change(3, 3, change_type="delete"),
        change(4, 1, row_status_code="ENTERED"),
    ]
    assert rows(
        build_status_history(changes(spark, *feed, feed[0])), by=["version_no"]
    ) == [
        (1, 1, "ENTERED", timestamp_at_day(0), timestamp_at_day(3), 2),
        (1, 2, None, timestamp_at_day(3), timestamp_at_day(3), 1),
        (1, 3, "DELETED", timestamp_at_day(3), None, 1),
    ]
