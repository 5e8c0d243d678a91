"""Compare reports that cannot be expressed in SQL with exact results computed in pandas."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from parcelworks.market import places
from parcelworks.rentals import rents, supply
from parcelworks.rentals.cleaning import prepare_market_listings
from parcelworks.rentals.rents import stratified_sample
from parcelworks.rentals.sql import CITY_RENTALS, CLEAN_RENTALS
from parcelworks.rentals.supply import find_frequent_addresses
from parcelworks.sales import prices as sales_prices
from parcelworks.sales.sql import PRICED_SALES, SALES
from parcelworks.sql_snippets import is_positive_finite
from tests import brute_force
from tests.comparison import assert_same_rows, duckdb_frame
from tests.helpers import collect_sorted_by_id, rows


def normalized_value_counts(texts):
    names = texts.dropna().map(lambda text: text.strip().title())
    return names[names != ""].value_counts()


def filter_by_values(df, **filters):
    for name, value in filters.items():
        df = df if value is None else df[df[name] == value]
    return df


def test_approx_quantile_rank_error_is_within_half_a_percent(spark, any_market):
    exact = duckdb_frame(f"FROM ({SALES}) WHERE isfinite(actual_worth)", any_market)
    actual = rows(sales_prices.run_approx_price_quantiles(spark, any_market))
    subtype_col = "property_sub_type_en"
    assert len(actual) == 6 * (
        exact.groupby(["year", subtype_col]).ngroups + exact[subtype_col].nunique()
    )
    for year, subtype, percentile, count, estimate in actual:
        prices = filter_by_values(
            exact, year=year, property_sub_type_en=subtype
        ).actual_worth
        min_rank = (prices < estimate).sum() + 1
        max_rank = (prices <= estimate).sum()
        tolerance = 0.005 * count + 1
        assert count == len(prices) and min_rank <= max_rank
        assert min_rank - tolerance <= percentile * count / 100 <= max_rank + tolerance


def test_distinct_properties_are_estimated_within_five_percent(spark, any_market):
    exact = duckdb_frame(f"FROM ({SALES}) WHERE property_id IS NOT NULL", any_market)
    exact = exact[["area_name_en", "year", "property_id"]]
    actual = rows(sales_prices.run_approx_distinct_properties(spark, any_market))
    assert sum(count for _, _, count, _ in actual) == 4 * len(exact)
    for area, year, count, estimate in actual:
        properties = filter_by_values(exact, year=year, area_name_en=area).property_id
        assert count == len(properties)
        assert estimate == pytest.approx(properties.nunique(), rel=0.05, abs=1)


def test_bootstrap_bounds_are_about_two_rank_standard_errors_from_median(
    spark, any_market
):
    groups = duckdb_frame(PRICED_SALES, any_market).groupby(
        ["year", "property_sub_type_en"]
    )
    actual = sorted(rows(sales_prices.run_median_price_bootstrap(spark, any_market)))
    assert len(actual) == (groups.size() >= 30).sum()
    for year, subtype, n, median, lower, upper in actual:
        prices = np.sort(groups.get_group((year, subtype)).worth_per_sqft)
        min_offset = 0.4 * math.sqrt(n)
        max_offset = 1.6 * math.sqrt(n)
        assert n == len(prices) and median == pytest.approx(np.median(prices))
        assert (
            prices[math.floor(n / 2 - max_offset) - 1]
            <= lower
            <= prices[math.ceil(n / 2 - min_offset)]
        )
        assert (
            prices[math.floor(n / 2 + min_offset) - 1]
            <= upper
            <= prices[math.ceil(n / 2 + max_offset)]
        )
    assert (
        sorted(rows(sales_prices.run_median_price_bootstrap(spark, any_market)))
        == actual
    )


def assert_frequency_estimates(estimates, counts):
    error = 0.001 * counts.sum()
    assert (
        set(counts.index[counts > 2 * error])
        <= set(estimates)
        <= set(counts.index[counts >= error])
    )
    assert all(
        abs(estimate - counts[address]) <= error
        for address, estimate in estimates.items()
    )


def test_finds_all_frequent_addresses(spark, any_market):
    counts = normalized_value_counts(
        duckdb_frame("FROM rental_listings", any_market).address
    )
    assert_frequency_estimates(
        dict(rows(supply.run_frequent_addresses(spark, any_market))), counts
    )


def test_finds_frequent_addresses_when_cardinality_exceeds_sketch_capacity(spark):
    n = F.col("id")
    tower = F.when(n % 3 == 0, 0).when(n % 7 == 0, n % 47).otherwise(n)
    listings = spark.range(150_000).select(
        F.format_string("Tower %d", tower).alias("address")
    )
    counts = listings.toPandas().address.value_counts()
    assert_frequency_estimates(dict(rows(find_frequent_addresses(listings))), counts)


def test_stratified_sample_takes_unbiased_ten_percent_per_location(spark, any_market):
    clean = duckdb_frame(CLEAN_RENTALS, any_market).set_index("row_id", drop=False)
    sample = collect_sorted_by_id(
        rents.run_dashboard_listing_sample(spark, any_market), "row_id", "weight"
    )
    listings = spark.read.parquet(f"{any_market}/rental_listings.parquet")
    repartitioned = prepare_market_listings(listings).repartition(3)
    assert (
        collect_sorted_by_id(stratified_sample(repartitioned), "row_id", "weight")
        == sample
    )

    locations = clean.groupby("location", dropna=False)
    stratum_size = locations.rent.transform("size")
    assert len(sample) == np.ceil(locations.size() / 10).sum()
    assert all(
        weight == stratum_size[i] / math.ceil(stratum_size[i] / 10)
        for i, weight in sample
    )
    for order_col in ("row_id", "row_label"):
        centred_rank = (locations[order_col].rank() - 0.5) / stratum_size - 0.5
        assert abs(sum(centred_rank[i] for i, _ in sample)) <= 1.5 * math.sqrt(
            len(sample)
        )


def test_sigma_clipped_rents_match_reference(spark, any_market):
    groups = {}
    query = f"SELECT location, beds::TEXT, rent FROM ({CITY_RENTALS}) WHERE {is_positive_finite('rent')}"
    for location, beds, rent in duckdb_frame(query, any_market).itertuples(index=False):
        key = location and location.strip().title(), beds and int(beds)
        groups.setdefault(key, []).append(rent)
    expected = [(*key, *brute_force.sigma_clip(rents)) for key, rents in groups.items()]
    assert_same_rows(
        rents.run_sigma_clipped_rents(spark, any_market).collect(), expected
    )


def test_location_area_fuzzy_match_agrees_with_brute_force(spark, any_market):
    areas = normalized_value_counts(
        duckdb_frame("FROM valuations", any_market).area_name_en
    )
    expected = []
    for location in normalized_value_counts(
        duckdb_frame("FROM rental_listings", any_market).location
    ).index:
        distance, _, area = min(
            (brute_force.edit_distance(location.lower(), area.lower()), -count, area)
            for area, count in areas.items()
        )
        expected.append(
            (location, area, distance) if distance <= 2 else (location, None, None)
        )
    assert_same_rows(
        places.run_location_area_match(spark, any_market).collect(), expected
    )
