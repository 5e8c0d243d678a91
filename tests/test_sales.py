import datetime as dt
from math import inf, nan

import pytest
from pyspark.sql import functions as F

from parcelworks.sales import cleaning, prices, quality, trends
from parcelworks.sales.cleaning import (
    SalesRules,
    clean_sales,
    prepare_dated_sales,
    incomplete_sales,
)
from tests.helpers import collect_sorted_by_id, read_csv_parts, rows, valuations


def sold(date, usd_per_sqft=100, **fields):
    return {"instance_date": date, "actual_worth": 3670.0 * usd_per_sqft, **fields}


def test_clean_sales_filters_on_raw_values_and_preserves_row_label_gaps(spark):
    raw_df = valuations(
        spark,
        {"property_type_en": "Land"},
        {"property_type_en": " land "},
        {"property_sub_type_en": " flat"},
        {"property_type_en": None},
        {"actual_worth": nan},
        {
            "row_status_code": None,
            "area_name_en": "\xa01st AL-bay\t",
            "actual_area": 0.0,
        },
    )
    clean_df = clean_sales(raw_df.withColumn("Branch no.", F.lit(" b1 ")))
    assert collect_sorted_by_id(clean_df, "row_id", "row_label") == [(2, 1), (6, 4)]
    assert collect_sorted_by_id(clean_df, "property_type_en") == ["Land", "Unit"]
    columns = [
        "instance_date",
        "row_status_code",
        "area_name_en",
        "actual_worth",
        "worth_per_sqft",
    ]
    assert collect_sorted_by_id(clean_df, *columns)[1] == (
        "01/31/2020",
        "Nan",
        "1St Al-Bay",
        100_000.0,
        inf,
    )
    assert collect_sorted_by_id(clean_df, "`Branch no.`") == [" b1 "] * 2


@pytest.mark.parametrize(
    ("written", "expected"),
    [
        (["2020-02-03", "02/04/2020", "junk"], ["02/03/2020", None, None]),
        ([None, "13-02-2020", "03-02-2020"], [None, "02/13/2020", "02/03/2020"]),
        (["03-02-2020", "13-02-2020"], ["03/02/2020", None]),
        (
            ["junk", "13/02/2020", "2020-02-03 10:00:00"],
            [None, "02/13/2020", "02/03/2020"],
        ),
    ],
)
def test_date_format_is_inferred_from_first_date_after_filtering(
    spark, written, expected
):
    land_row = {"property_type_en": "Land", "instance_date": "1/1/2020"}
    entered_rows = (
        {"instance_date": date, "row_status_code": "ENTERED"} for date in written
    )
    raw_df = valuations(spark, land_row, *entered_rows).orderBy(F.desc("row_id"))
    assert collect_sorted_by_id(incomplete_sales(raw_df), "instance_date") == expected


def test_incomplete_sales_preserve_raw_text_and_aed_amounts(spark):
    statuses = ["COMPLETED", "entered", "COMMITTED"]
    raw_df = valuations(
        spark, *({"row_status_code": s, "area_name_en": " bay"} for s in statuses)
    )
    columns = ["row_label", "row_id", "area_name_en", "actual_worth"]
    assert rows(incomplete_sales(raw_df), *columns) == [(1, 3, " bay", 367_000.0)]


def test_custom_sales_rules_override_defaults(spark):
    rules = SalesRules(subtypes=("Shop",), aed_per_usd=2, date_layout="d/M/yyyy")
    raw_df = valuations(
        spark, {}, {"property_sub_type_en": "Shop", "instance_date": "3/4/2020"}
    )
    sales_df = prepare_dated_sales(raw_df, rules)
    assert rows(sales_df, "sale_date", "actual_worth") == [
        (dt.date(2020, 4, 3), 183_500)
    ]


def test_saved_sales_reload_with_year_as_second_column_and_na_tokens_as_null(
    spark, tmp_path
):
    raw_df = valuations(
        spark, {"area_name_en": "n/a", "row_status_code": None, "remarks": ' a,"b"\n'}
    )
    path = cleaning.save_clean_sales(clean_sales(raw_df), str(tmp_path))
    assert read_csv_parts(path)[0][:2] == ["", "procedure_number"]
    reloaded_df = cleaning.load_clean_sales(spark, path)
    assert reloaded_df.columns[:3] == ["procedure_number", "year", "property_id"]
    assert rows(reloaded_df, "area_name_en", "row_status_code", "remarks") == [
        (None, "Nan", ' a,"b"\n')
    ]
    for sales_df in (reloaded_df, prepare_dated_sales(raw_df)):
        report_df = cleaning.yearly_average_price(sales_df, "area_name_en")
        assert rows(report_df) == [(2020, None, 100_000)]


def test_saved_sales_preserve_export_order_across_part_files(spark, tmp_path):
    raw_df = valuations(
        spark, *({"procedure_number": i} for i in range(1, 301))
    ).repartition(5)
    _, records = read_csv_parts(
        cleaning.save_clean_sales(clean_sales(raw_df), str(tmp_path))
    )
    assert [record[:2] for record in records] == [[str(i)] * 2 for i in range(1, 301)]


def test_quarantine_stores_full_rows_partitioned_by_first_reject_reason(
    spark, tmp_path
):
    quality.quarantine_rejects(valuations(spark, {"actual_worth": None}), str(tmp_path))
    raw_df = valuations(
        spark,
        {},
        {"property_type_en": "Land", "property_sub_type_en": None, "remarks": "plot"},
        {"instance_date": "1/1/2020", "actual_worth": None},
        {"area_name_en": " "},
    )
    quarantined_df = quality.quarantine_rejects(raw_df, str(tmp_path))
    assert collect_sorted_by_id(quarantined_df, "row_id", "reason") == [
        (2, "land"),
        (3, "bad_date"),
    ]
    assert collect_sorted_by_id(quarantined_df, "remarks") == ["plot", None]
    partition_dirs = {
        path.name for path in tmp_path.glob("rejected_valuations/reason=*")
    }
    assert partition_dirs == {"reason=land", "reason=bad_date"}


def test_date_is_ambiguous_only_if_day_first_and_month_first_parses_differ(spark):
    raw_df = valuations(
        spark, *map(sold, ["3/4/2020", "4/4/2020", "13/4/2020", "junk"])
    )
    assert collect_sorted_by_id(quality.repair_dates(raw_df), "ambiguous") == [
        True,
        False,
        False,
        False,
    ]


def test_comparables_are_one_to_180_days_old(spark):
    dates = ["2020-01-01", "2020-01-01", "2020-06-29", "2020-06-30"]
    sales_df = prepare_dated_sales(
        valuations(spark, *map(sold, dates, [300, 100, 200, 400]))
    )
    actual = collect_sorted_by_id(
        prices.compare_to_recent_sales(sales_df), "comparables", "price_ratio"
    )
    assert actual == [(0, None), (0, None), (2, 1.0), (1, 2.0)]


def test_price_growth_requires_consecutive_years_and_ties_share_a_rank(spark):
    history = [("A", 2019, 1), ("A", 2020, 2), ("B", 2019, 3), ("B", 2020, 6)]
    history += [("C", 2019, 1), ("C", 2020, 1), ("D", 2018, 1), ("D", 2020, 9)]
    raw_df = valuations(
        spark, *(sold(f"{y}-05-05", p, area_name_en=a) for a, y, p in history)
    )
    growth_df = trends.compute_area_price_growth(prepare_dated_sales(raw_df)).filter(
        F.col("year") == 2020
    )
    assert rows(growth_df, "growth_rank", by=["area_name_en"]) == [1, 1, 3, None]


def test_mix_adjusted_index_is_unaffected_by_shift_to_higher_priced_areas(spark):
    raw_df = valuations(
        spark,
        sold("2020-01-01", 100),
        sold("2020-07-01", 110),
        *[sold("2020-07-01", 900, area_name_en="Palm")] * 5,
        sold("2020-10-01", 5, area_name_en="Desert"),
        sold("2021-01-01", 500),
    )
    index_df = trends.compute_mix_adjusted_index(prepare_dated_sales(raw_df)).orderBy(
        "quarter_start"
    )
    shared_strata, index_values = zip(*rows(index_df, "shared_strata", "price_index"))
    assert shared_strata == (0, 1, 0, 0) and index_values == pytest.approx(
        [100, 110, 110, 110]
    )
