import math
import random

import pytest

from parcelworks.market.screening import buy_to_let_screen, sum_over_ranges
from parcelworks.rentals.cleaning import RentalRules, city_rentals
from parcelworks.sales.cleaning import SalesRules, prepare_dated_sales
from tests.helpers import listings, rows, table, valuations


def test_range_sums_match_brute_force_with_hot_key_and_extreme_outlier(spark):
    rng = random.Random(5)
    group_keys = ["hot"] * 6 + ["a", "b", None]
    points = [
        (rng.choice(group_keys), float(rng.randrange(300)), rng.random())
        for _ in range(900)
    ]
    points += [("hot", 3.0, 1e300), ("hot", None, 1.0), ("single", 7.0, 2.0)]
    lower_bounds = [float(rng.randrange(-20, 320)) for _ in range(400)]
    ranges = [
        (rng.choice(group_keys), low, low + rng.randrange(-5, 150))
        for low in lower_bounds
    ]
    ranges += [
        ("hot", -math.inf, math.inf),
        ("hot", None, 9.0),
        ("pointless", 0.0, 9.0),
    ]
    ranges += [("single", 7.0, 7.0)] * 2
    expected = {}
    for key, low, high in (range_row for range_row in ranges if None not in range_row):
        values_in_range = [
            v for k, x, v in points if k == key and x is not None and low <= x <= high
        ]
        if values_in_range:
            expected[key, low, high] = math.fsum(values_in_range)

    actual = rows(
        sum_over_ranges(
            table(spark, "k string, x double, v double", points),
            table(spark, "k string, low double, high double", ranges),
            ["k"],
            "x",
            ["v"],
        )
    )
    assert len(actual) == len(expected)
    assert {row[:3]: row[3] for row in actual} == pytest.approx(expected, rel=1e-12)


def test_buy_to_let_screen_uses_latest_sale_and_similar_sized_listings(spark):
    sales_df = valuations(
        spark,
        {"property_id": 1, "actual_worth": 100_000.0},
        {"property_id": 2, "actual_worth": 100_000.0},
        {"property_id": 2, "actual_worth": 150_000.0, "instance_date": "2020-04-01"},
        {"property_id": 2, "actual_worth": 250_000.0, "instance_date": "2020-04-01"},
        {"property_id": 2, "actual_area": 0.0, "instance_date": "2020-05-01"},
        {"property_id": 3, "actual_worth": 100_000.0},
        {
            "property_id": 3,
            "property_sub_type_en": "Office",
            "instance_date": "2020-04-01",
        },
        {"property_id": 4, "actual_worth": 300_000.0, "property_sub_type_en": "Villa"},
        {"property_id": None, "actual_worth": 100_000.0},
    )
    listings_df = listings(
        spark,
        {
            "area_in_sqft": 800,
            "rent": 10_000.0,
            "location": " marina",
            "type": "APARTMENT",
        },
        {"area_in_sqft": 1200, "rent": 25_000.0},
        {"area_in_sqft": 1200, "rent": 25_000.0},
        {"area_in_sqft": 799},
        {"area_in_sqft": 1201},
        {"rent": 0.0},
        {"rent": math.inf},
        {"location": None},
        {"city": "Ajman"},
        {"type": "Townhouse"},
    )
    screen_df = buy_to_let_screen(
        prepare_dated_sales(sales_df, SalesRules(aed_per_usd=1.0)),
        city_rentals(listings_df, RentalRules(aed_per_usd=1.0)),
    )
    # The median flat price doubles from Q1 to Q2.
    assert rows(screen_df, by=["property_id"]) == [
        pytest.approx((1, 1, 200_000.0, 3, 2, 20_000.0, 0.1)),
        pytest.approx((2, 4, 250_000.0, 3, 2, 20_000.0, 0.08)),
        pytest.approx((4, 8, 600_000.0, 0, 0, None, None)),
    ]
