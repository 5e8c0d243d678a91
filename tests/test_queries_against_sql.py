"""Every report with a DuckDB reference query must match its result, including columns and types."""

import re

import pytest

from tests.comparison import assert_matches_sql, queries_with_sql
from tests.helpers import physical_plan

QUERIES = queries_with_sql()
# The main jobs, plus reports whose thresholds or densities require realistic data volumes.
TYPICAL_MARKET_QUERIES = [
    "sales_files_to_reports",
    "rental_files_to_export",
    "monthly_fx",
    "fx_series_scan",
    "rent_index_scan",
    "clean_sales",
    "avg_price_by_year_area",
    "clean_rentals",
    "price_outliers",
    "mix_adjusted_price_index",
    "rental_hotspots",
    "nearest_comparable_rentals",
    "same_unit_clusters",
    "gross_rental_yield",
    "fx_risk_measures",
    "buy_to_let_screen",
    "dashboard_star_schema",
    "undeclared_csv_to_table",
    "stream_posting_reviews",
]
# Reports that must return rows, or make data-dependent decisions, even on empty input.
EMPTY_TABLE_QUERIES = [
    "sales_files_to_reports",
    "rental_files_to_export",
    "fx_series_scan",
    "rent_index_scan",
    "sales_reject_quarantine",
    "valuation_column_profile",
    "price_cube",
    "price_outliers",
    "average_rent",
    "rental_null_counts",
    "rental_cleaning_funnel",
    "rent_floor_bands",
    "nearest_comparable_rentals",
    "same_unit_clusters",
    "rents_rebased_to_index",
    "sales_year_backfill",
    "stream_distinct_listings",
    "buy_to_let_screen",
    "dashboard_star_schema",
    "stored_table_maintenance",
    "undeclared_csv_to_table",
    "delivery_extra_fields",
    "cleaning_run_metrics",
    "listing_takedown",
    "stream_posting_reviews",
]


def assert_query_matches_sql(spark, name, data_dir):
    query, reference_sql = QUERIES[name]
    result_df = query(spark, data_dir)
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython", physical_plan(result_df)
    )
    assert_matches_sql(result_df, reference_sql, data_dir)


@pytest.mark.parametrize("name", TYPICAL_MARKET_QUERIES)
def test_query_matches_sql_on_typical_data(spark, typical_market, name):
    assert_query_matches_sql(spark, name, typical_market)


@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_sql_on_edge_case_data(spark, awkward_market, name):
    assert_query_matches_sql(spark, name, awkward_market)


@pytest.mark.parametrize("name", EMPTY_TABLE_QUERIES)
def test_query_matches_sql_on_empty_tables(spark, empty_market, name):
    assert_query_matches_sql(spark, name, empty_market)
