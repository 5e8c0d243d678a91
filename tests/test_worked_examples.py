"""Test reports against hand-calculated results using synthetic edge-case rows."""

import datetime as dt
from math import log, nan, sqrt

import pytest

from parcelworks.reports import discover_reports
from parcelworks.sources.tables import RENT_INDEX_RECORD_SCHEMA, SCHEMAS
from tests.comparison import assert_same_rows
from tests.helpers import listings, timestamp_at_day, rows, table, valuations

FILES_SCHEMA = "file_id bigint, file_name string, content string"
OTHER_SCHEMAS = {
    "fx_observations": SCHEMAS["fx_observations"],
    "rent_index": f"row_id bigint, file_name string, {RENT_INDEX_RECORD_SCHEMA}",
    "fx_files": "file_id bigint, series_id string, fetched_at timestamp_ntz, content string",
    "valuation_files": FILES_SCHEMA,
    "listing_files": FILES_SCHEMA,
}
FX_SERIES_IDS = (
    "EXUSEU",
    "EXUSUK",
    "EXJPUS",
    "EXCAUS",
    "EXSZUS",
    "EXUSAL",
    "EXINUS",
    "EXCHUS",
)
LONG_NAME = "إيجارات" * 30
SALES_HEADER = (
    "instance_date,property_type_en,property_sub_type_en,area_name_en,actual_worth"
)


@pytest.fixture
def report(spark, tmp_path):
    """Return a function that writes any given tables and runs a report on all written so far."""

    def run_report(report_name, **tables):
        builders = {"valuations": valuations, "rental_listings": listings}
        for table_name, data in tables.items():
            builder = builders.get(table_name)
            df = (
                builder(spark, *data)
                if builder
                else table(spark, OTHER_SCHEMAS[table_name], data)
            )
            df.write.parquet(str(tmp_path / f"{table_name}.parquet"))
        return rows(discover_reports()[report_name](spark, str(tmp_path)))

    return run_report


def make_sale(usd, date="2020-01-31", area="Bay", sqft=1.0, **overrides):
    fields = {"instance_date": date, "area_name_en": area, "actual_area": sqft}
    return {"actual_worth": usd * 367 / 100, **fields, **overrides}


def home(usd, **overrides):
    return {"rent": usd * 367 / 100, **overrides}


def month(year, month_num=1):
    return dt.date(year + (month_num - 1) // 12, (month_num - 1) % 12 + 1, 1)


def make_jpy_observations(rates):
    """Return observations for the given JPY rates plus one early observation per series."""
    baseline = [
        (series_id, month(2010), 1.0, timestamp_at_day(0))
        for series_id in FX_SERIES_IDS
    ]
    return baseline + [
        ("EXJPUS", date, rate, timestamp_at_day(0)) for date, rate in rates.items()
    ]


def make_rent_index_row(
    row_id, year, month_num, monthly, annual, file_name="apartments.csv"
):
    return row_id, file_name, f"{month_num}/1/{year % 100}", year, None, monthly, annual


def test_counts_are_sorted_by_descending_frequency(report):
    frequencies = {"d": 6, "A": 5, "f": 4, "a": 3, "c ": 2, "c": 1}
    data = [
        {"row_status_code": s}
        for s in sorted(frequencies)
        for _ in range(frequencies[s])
    ]
    edge_cases = [
        {"property_type_en": "Land"},
        {"property_type_en": None, "property_sub_type_en": "Shop"},
    ]
    data += [{**row, "row_status_code": None} for row in edge_cases]
    assert report("status_counts", valuations=data) == list(frequencies.items())
    actual = {}
    for stage, column, *value_count in report("sales_category_counts"):
        actual.setdefault((stage, column), []).append(tuple(value_count))
    assert actual == {
        ("not_land", "property_type_en"): [("Unit", 21)],
        ("not_land", "property_sub_type_en"): [("Flat", 21), ("Shop", 1)],
        ("kept_subtypes", "property_sub_type_en"): [("Flat", 21)],
        ("kept_subtypes", "row_status_code"): list(frequencies.items()),
    }


def test_listings_are_sorted_by_ascending_rent_and_floor_is_inclusive(report):
    data = [{"rent": rent} for rent in (3e5, 91_750.0, None, 2e5, 91_749.0, 91_750.0)]
    assert [row[0] for row in report("listings_by_rent", rental_listings=data)] == [
        3,
        5,
        2,
        6,
        4,
        1,
    ]
    assert [row[0] for row in report("rentals_above_floor")] == [2, 6, 4, 1]


def test_spelling_variants(report):
    data = [
        {"area_name_en": name} for name in ("1st AL-bay", "1St Al-Bay", "\xa0", None)
    ]
    expected = [("1St Al-Bay", 2, 2, "1St Al-Bay", 1), ("", 1, 1, "\xa0", 1)]
    assert_same_rows(report("area_spelling_variants", valuations=data), expected)


def test_distinguishes_exact_duplicates_from_restatements(report):
    procedure_values = [
        (1, nan),
        (1, None),
        (2, 5.0),
        (2, 5.0),
        (2, None),
        (3, 1.0),
        (None, 1.0),
        (None, 1.0),
    ]
    data = [
        {"procedure_number": number, "actual_worth": value}
        for number, value in procedure_values
    ]
    expected = [(1, 2, 1, 1, 2, None, None), (2, 3, 2, 3, 5, 5.0, None)]
    assert_same_rows(report("repeated_valuations", valuations=data), expected)


def test_incomplete_share_compares_raw_statuses_and_includes_null_year(report):
    data = [{"row_status_code": status} for status in ("ENTERED", "entered", None)]
    data += [
        {"row_status_code": "COMMITTED", "actual_worth": nan},
        {"instance_date": "1/2/2020"},
    ]
    expected = [(2020, 4, 2, 0.5, 1), (None, 1, 0, 0.0, 0)]
    assert_same_rows(report("incomplete_share_by_year", valuations=data), expected)


def test_price_cube_pooled_rate_excludes_sales_without_floor_area(report):
    data = [
        make_sale(100, sqft=2.0),
        make_sale(300, sqft=8.0),
        make_sale(800, area="Hill", sqft=0.0),
    ]
    aggregates = [("Bay", 2, 400.0, 200.0, 40.0), ("Hill", 1, 800.0, 800.0, None)]
    aggregates.append((None, 3, 1200.0, 400.0, 40.0))
    expected = [
        (y, s, *row) for y in (2020, None) for s in ("Flat", None) for row in aggregates
    ]
    assert_same_rows(report("price_cube", valuations=data), expected)


def test_outliers_require_five_peers_and_both_deviation_thresholds(report):
    data = [make_sale(usd) for usd in (10, 99, 100, 100, 101, 125, 200)]
    data += [make_sale(usd, area="Hill") for usd in (100, 100, 100, 900)]
    expected = [(1, 10.0, 100.0, 1.0, "low"), (7, 200.0, 100.0, 1.0, "high")]
    assert_same_rows(report("price_outliers", valuations=data), expected)


def test_rolling_price_uses_twelve_month_window(report):
    data = [
        make_sale(100),
        make_sale(200),
        make_sale(600, "2020-12-01"),
        make_sale(50, "2022-01-01"),
    ]
    rolling_stats = [
        (2, 2, 150.0),
        *[(0, 2, 150.0)] * 10,
        (1, 3, 300.0),
        *[(0, 1, 600.0)] * 11,
    ]
    rolling_stats += [(0, 0, None), (1, 1, 50.0)]
    expected = [
        ("Bay", month(2020, month_num), *row)
        for month_num, row in enumerate(rolling_stats, 1)
    ]
    assert_same_rows(report("rolling_area_price", valuations=data), expected)


def test_top_sales_break_ties_by_export_order(report):
    actual = report(
        "top_sales_by_area_year", valuations=[make_sale(usd) for usd in (5, 9, 5, 5)]
    )
    assert sorted(row[2:4] for row in actual) == [(1, 2), (2, 1), (3, 3)]


def test_funnel_stages_filter_cumulatively(report):
    data = [{}, {"posted_date": "x"}, {"city": "dubai"}, {"city": None}, {"rent": nan}]
    data += [{"latitude": nan}, {"latitude": None}]
    actual = report("rental_cleaning_funnel", rental_listings=data)
    assert [row[2:] for row in sorted(actual)] == [
        (7, 0),
        (6, 1),
        (5, 1),
        (3, 2),
        (2, 1),
    ]


def test_listing_rules_at_boundary_values(report):
    invalid_by_rule = {
        "no_rent": {"rent": 0.0},
        "no_size": {"area_in_sqft": nan},
        "rate_mismatch": {"rent_per_sqft": 110.12},
        "no_position": {"latitude": nan, "longitude": 999.0},
        "bad_position": {"latitude": 0.0, "longitude": 0.0},
        "bad_date": {"posted_date": "2023-02-29"},
        "negative_age": {"age_of_listing_in_days": -1},
    }
    valid_listing = {
        "rent_per_sqft": 110.105,
        "latitude": 90.0,
        "longitude": 0.0,
        "age_of_listing_in_days": 0,
    }
    actual = report(
        "listing_rule_violations",
        rental_listings=[*invalid_by_rule.values(), valid_listing],
    )
    assert sorted(actual) == list(enumerate(invalid_by_rule, 1))


def test_rent_band_lower_bound_is_inclusive(report):
    data = [home(usd) for usd in (-1, 0, 25_000, 275_000)]
    expected = [(0, 1, 3, 1e5)] + [
        (5_000 * n, int(n == 5), 2, 1.5e5) for n in range(1, 6)
    ]
    expected += [(5_000 * n, int(n == 40), 1, 2.75e5) for n in range(6, 41)]
    assert_same_rows(report("rent_floor_bands", rental_listings=data), expected)


def test_benchmarks_and_percentiles_group_nulls_and_rank_ties_equally(report):
    data = [
        home(usd, beds=0, rent_per_sqft=None, address=str(i))
        for i, usd in enumerate((3e4, 3e4, 4e4))
    ]
    data += [
        home(1e5, beds=0, rent_per_sqft=None, location=" MARINA"),
        home(5e4, beds=None),
    ]
    assert_same_rows(
        [row[2:] for row in report("rent_benchmarks", rental_listings=data)],
        [(0, 4, 3.5e4, None, 5e4, 2.5e4), (None, 1, 5e4, 30.0, None, 2.5e4)],
    )
    assert sorted(report("rent_percentile_ranks")) == [
        (1, 0.0, 1, 4, 0.0),
        (2, 0.0, 1, 4, 0.0),
        (3, 0.4, 5, 4, 0.5),
        (4, 0.8, 9, 4, 0.75),
        (5, 0.6, 7, 1, 0.0),
    ]


def test_furnishing_premium_weights_matched_groups_by_furnished_count(report):
    unfurnished = [home(3e4, beds=beds, furnishing="unfurnished") for beds in (1, 2)]
    data = [
        *unfurnished,
        home(5e4, beds=1),
        home(7e4, beds=1),
        home(1.5e5, beds=2),
        home(9e5, beds=3),
    ]
    assert_same_rows(
        report("furnishing_premium", rental_listings=data), [("Marina", 2, 3, 2, 3.0)]
    )


def test_map_grid_floors_coordinates_and_breaks_type_ties_alphabetically(report):
    coords = {"latitude": -0.0001, "longitude": 1.0}
    data = [
        home(3e4, type="Villa", **coords),
        home(5e4, **coords),
        home(9e4, latitude=0.0, longitude=0.0),
    ]
    expected = [
        (resolution, -1, resolution, 2, 4e4, "Apartment")
        for resolution in (16, 128, 1024)
    ]
    assert_same_rows(report("rent_map_grid", rental_listings=data), expected)


def test_hotspots_connect_diagonally_but_not_through_sparse_cells(report):
    data = [
        home(
            3e4 + 1e4 * cell,
            latitude=1 + cell / 256,
            longitude=cell / 256,
            address=str(n),
        )
        for cell, listing_count in enumerate((5, 5, 4, 5))
        for n in range(listing_count)
    ]
    expected = [(1, 2, 10, 3.5e4), (15, 1, 5, 6e4)]
    assert_same_rows(report("rental_hotspots", rental_listings=data), expected)


def test_withdrawn_rate_is_forward_filled_and_logged_as_revision(report):
    values = [
        (month(2020), 3.0, 0),
        (dt.date(2020, 1, 2), 5.0, 0),
        (month(2021), 2.0, 0),
    ]
    values += [
        (month(2020, 2), value, day) for day, value in enumerate((9.0, 9.0, nan, None))
    ]
    data = [
        ("A", date, value, timestamp_at_day(day)) for date, value, day in values * 2
    ]
    assert sorted(
        row[1:] for row in report("fx_monthly_panel", fx_observations=data)
    ) == [
        (month(2020), 2, 4.0, 0),
        *(
            (month(2020, 1 + months_stale), 0, 4.0, months_stale)
            for months_stale in range(1, 12)
        ),
        (month(2021), 1, 2.0, 0),
    ]
    # One log return of -ln(2) and eleven zeros have a sample stddev of ln(2) / sqrt(12).
    final_metrics = (0.5, log(2) / sqrt(12) * sqrt(12), 0.5)
    risk_metrics = [(None, None, 1.0), *[(1.0, None, 1.0)] * 11, final_metrics]
    expected = [
        ("A", month(2020, month_num), *row)
        for month_num, row in enumerate(risk_metrics, 1)
    ]
    assert_same_rows(report("fx_risk_measures"), expected)
    assert report("fx_revision_log") == [
        ("A", month(2020, 2), timestamp_at_day(2), timestamp_at_day(1), 9.0, None)
    ]


@pytest.mark.parametrize(
    "others", [(), FX_SERIES_IDS], ids=["one series", "all series"]
)
def test_failed_download_falls_back_to_earlier_downloads(report, others):
    data = [
        (
            3,
            "EXUSEU",
            timestamp_at_day(0),
            "DATE,EXUSEU\n2020-01-01,8\n2020-02-01,4\n2020-03-01,5",
        ),
        (
            2,
            "EXUSEU",
            timestamp_at_day(0.5),
            "DATE,EXUSEU\n2020-01-01,9\n2020-01-01,2\n2020-03-01,.",
        ),
        (1, "EXUSEU", timestamp_at_day(2), None),
        *(
            (9 + i, s, timestamp_at_day(-1), f"DATE,{s}\n2020-01-01,1")
            for i, s in enumerate(others[1:])
        ),
    ]
    actual = report("fx_files_to_monthly", fx_files=data)
    assert [(row[0], row[4]) for row in actual] == [
        ("1/1/20", 0.5),
        ("2/1/20", 0.25),
        ("3/1/20", None),
    ]
    assert actual[0][5:] == ((*[1.0] * 7, True) if others else (*[None] * 7, False))
    assert ("EXUSEU", 3, 1, timestamp_at_day(0.5), True) in report("fx_download_health")


def test_audit_inspection_and_streaming_accept_any_file_name(report):
    content = f"{
        SALES_HEADER
    },row_status_code,Branch\n2020-01-31,Unit,Flat,bay,367,ENTERED\n\n,,,,,,,"
    actual = report(
        "delivery_audit", valuation_files=[(1, LONG_NAME, content)], listing_files=[]
    )
    missing_columns = "actual_area,procedure_number,property_id,remarks"
    assert actual == [
        ("valuation_files", 1, LONG_NAME, 2, 1, 1, missing_columns, "branch")
    ]
    assert [row[:2] for row in report("stream_valuation_files")] == [(LONG_NAME, 1)]
    assert sorted(report("sales_files_inspection")) == [
        ("incomplete", "instance_date", "01/31/2020", 1),
        ("incomplete", "row_status_code", "ENTERED", 1),
        ("kept_subtypes", "property_sub_type_en", "Flat", 1),
        ("kept_subtypes", "row_status_code", "ENTERED", 1),
        ("not_land", "property_sub_type_en", "Flat", 1),
        ("not_land", "property_type_en", "Unit", 1),
    ]


def test_rent_index_scan_accepts_any_file_name(report):
    actual = report(
        "rent_index_scan",
        rent_index=[make_rent_index_row(1, 2020, 1, 1, 12, f"{LONG_NAME}.csv")],
    )
    assert actual == [(LONG_NAME, month(2020), 1, 12, True)]


def test_single_file_export_preserves_index_gaps_and_values(report):
    remarks = ' "a",\r\nb\r'
    dates = [
        "2020/01/31",
        "2020/1/31",
        "20200229",
        "3 fEB 2020",
        "30 Feb 2020",
        "13/1/2020",
    ]
    data = [
        make_sale(100, date, sqft=float(i), remarks=remarks)
        for i, date in enumerate(dates)
    ]
    actual = sorted(report("sales_single_file_export", valuations=data))
    assert [(*row[:2], row[4], *row[-2:]) for row in actual] == [
        (1, 1, "01/31/2020", remarks, None),
        (2, 3, "02/29/2020", remarks, 50.0),
        (3, 4, "02/03/2020", remarks, 100 / 3),
        (4, 6, "01/13/2020", remarks, 20.0),
    ]


def test_sales_and_listings_join_on_area(report):
    sales = [
        make_sale(100),
        make_sale(500),
        make_sale(900, "2021-01-01"),
        make_sale(7, area=" "),
    ]
    rentals = [
        home(3e4, location=" BAY", posted_date="2020-05-05"),
        home(5e4, location="Hill"),
    ]
    actual = report("saved_tables_sql", valuations=sales, rental_listings=rentals)
    assert_same_rows(actual, [("bay", 3, 500.0, 1, 3e4), ("hill", 0, None, 1, 5e4)])
    assert_same_rows(
        report("gross_rental_yield"),
        [("Bay", "apartments", 2020, 2, 1, 300.0, 30.0, 0.1)],
    )


def test_correlation_requires_twelve_valid_months(report):
    rates = {month(2020, month_num): float(month_num) for month_num in range(1, 25)}
    data = [make_sale(100 / rate, str(date)) for date, rate in rates.items()]
    data += [{**row, "area_name_en": "Hill"} for row in data[1:]]
    actual = report(
        "area_price_fx_correlation",
        valuations=data,
        fx_observations=make_jpy_observations(rates),
    )
    assert_same_rows(actual, [("Bay", "JPY", 12, -1.0)])


def test_returns_and_ratios_use_rent_index_for_matching_period(report):
    tables = {
        "valuations": [
            make_sale(1_000),
            make_sale(1_000, "2021-01-01"),
            make_sale(1_400, "2021-02-01"),
        ],
        "fx_observations": make_jpy_observations(
            {month(2020): 100.0, month(2021): 140.0, month(2021, 6): 160.0}
        ),
        "rent_index": [
            make_rent_index_row(1, 2021, 1, 10, 367),
            make_rent_index_row(2, 2021, 2, 30, 0),
        ],
        "rental_listings": [
            home(100, posted_date=day) for day in ("2020-12-31", "2021-01-31", "x")
        ],
    }
    expected = [
        ("apartments", 2021, "AED", 1.2, 0.1, 1.0, 1.3),
        ("apartments", 2021, "JPY", 1.2, 0.1, 1.5, 1.95),
    ]
    assert_same_rows(report("foreign_buyer_total_return", **tables), expected)
    assert_same_rows(
        [row[1:] for row in report("price_to_rent_by_month")],
        [
            (month(2020), 1, 1_000.0, None, None),
            (month(2021), 1, 1_000.0, 100.0, 10.0),
            (month(2021, 2), 1, 1_400.0, None, None),
        ],
    )
    expected = [
        (1, "apartments", None, 100.0, None),
        (2, "apartments", month(2021), 100.0, 300.0),
    ]
    assert_same_rows(report("rents_rebased_to_index"), expected)
