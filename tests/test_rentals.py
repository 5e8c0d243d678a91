import datetime as dt
from math import nan

from pyspark.sql import functions as F

from parcelworks.rentals import maps, supply
from parcelworks.rentals import rents as rentals_rents
from parcelworks.rentals.cleaning import (
    POSTING_COLUMNS,
    RentalRules,
    city_rentals,
    clean_rentals,
)
from tests.helpers import collect_sorted_by_id, listings, rows


def test_city_filter_keeps_exact_matches_and_nulls(spark):
    raw_df = listings(
        spark, *({"city": city} for city in ["Dubai", "dubai", "Ra's Port", None])
    )
    assert collect_sorted_by_id(city_rentals(raw_df), "row_id") == [1, 4]
    custom_rules = RentalRules(cities=("Ra's Port",))
    assert collect_sorted_by_id(
        city_rentals(raw_df.drop(*POSTING_COLUMNS), custom_rules), "row_id"
    ) == [3, 4]


def test_clean_rentals_deduplicates_reposts_but_keeps_case_variants(spark):
    raw_df = listings(
        spark,
        {"type": "villa", "baths": None},
        {"type": "villa", "baths": None, "posted_date": "2024-03-01"},
        {"type": "VILLA", "baths": None},
        {"rent": 91_750.0, "beds": 0, "type": None},
        {"rent": 91_749.0},
        {"latitude": nan},
    )
    clean_df = clean_rentals(city_rentals(raw_df.withColumn("agent", F.lit(" x "))))
    assert rows(
        clean_df, "row_label", "row_id", "type", "beds", "rent_per_bed", "rent_per_bath"
    ) == [
        (1, 4, None, 0, 25_000, 12_500),
        (2, 1, "Villa", 2, 15_000, None),
        (3, 3, "Villa", 2, 15_000, None),
    ]
    assert rows(clean_df, "agent") == [" x "] * 3


def test_rent_summaries_include_zero_and_missing_rents(spark):
    rents = [nan, 0.0, 0.0, 330_300.0]
    rentals_df = city_rentals(listings(spark, *({"rent": rent} for rent in rents)))
    assert rows(rentals_rents.average_rent(rentals_df)) == [(30_000,)]
    assert rows(rentals_rents.rent_summary_by_city(rentals_df)) == [
        ("Dubai", 4, 30_000, 30, 0, 90_000)
    ]
    lowest_rents_df = rentals_rents.lowest_rent_levels(rentals_df, levels=2)
    assert rows(lowest_rents_df, "rent", "row_id", "count") == [(None, 1, 1), (0, 2, 2)]


def test_relisting_spell_gap_is_measured_from_latest_end_date(spark):
    postings = [
        ("2024-01-01", 60),
        ("2024-01-05", 1),
        ("2024-03-15", 0),
        ("2024-03-30", 2),
    ]
    raw_df = listings(
        spark, *({"posted_date": d, "age_of_listing_in_days": a} for d, a in postings)
    )
    spells_df = supply.merge_relisting_spells(raw_df)
    assert rows(
        spells_df, "first_row_id", "end_date", "postings", by=["start_date"]
    ) == [
        (1, dt.date(2024, 3, 15), 3),
        (4, dt.date(2024, 4, 1), 1),
    ]


def test_extreme_rent_does_not_affect_daily_average_after_posting_expires(spark):
    raw_df = listings(
        spark,
        {"posted_date": "2024-01-30", "age_of_listing_in_days": 0, "rent": 3.67e30},
        {"posted_date": "2024-01-30", "age_of_listing_in_days": 2},
    )
    daily_df = supply.count_daily_active_listings(raw_df).orderBy("active_date")
    assert rows(daily_df, "active_listings", "new_listings") == [(2, 2), (1, 0), (1, 0)]
    assert rows(daily_df, "avg_rent")[1:] == [30_000, 30_000]


def test_same_unit_clusters_link_transitively_by_address_coordinates_and_size(spark):
    raw_df = listings(
        spark,
        {"address": "A", "latitude": None},
        {"address": " a ", "area_in_sqft": 1005.0},
        {"address": "B", "area_in_sqft": 1010.0},
        {"address": "B", "area_in_sqft": 1015.5},
        {"address": "A", "beds": 3},
        *[{"address": " ", "latitude": 0.0, "longitude": 0.0}] * 2,
        *[{"beds": None}] * 2,
    )
    assert collect_sorted_by_id(supply.same_unit_clusters(raw_df), "cluster_id") == [
        1,
        1,
        1,
        4,
        5,
        6,
        7,
        8,
        9,
    ]


def test_missing_coordinates_are_imputed_from_address_then_location(spark):
    raw_df = listings(
        spark,
        {"latitude": 10.0},
        {"latitude": 20.0},
        {"latitude": 80.0, "address": "Other"},
        {"latitude": 99.0},
        {"longitude": None, "address": "TOWER 1 "},
        {"latitude": nan, "address": ""},
        {"latitude": None, "address": None, "location": "Nowhere"},
    )
    assert collect_sorted_by_id(maps.fill_missing_coordinates(raw_df)) == [
        (5, "address", 15.0, 55.0),
        (6, "location", 20.0, 55.0),
        (7, "none", None, None),
    ]
