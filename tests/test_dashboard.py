import datetime as dt

import pytest

from parcelworks.plans import dashboard
from parcelworks.plans.dashboard import (
    AREAS,
    LISTINGS,
    MONTHS,
    SALES,
    ReferentialIntegrityError,
    DashboardModel,
    check_referential_integrity,
)
from tests.helpers import collect_sorted_by_id, listings, rows, table, valuations

JANUARY = dt.date(2020, 1, 1)
FEBRUARY = dt.date(2020, 2, 1)


@pytest.fixture
def rates(spark):
    quotes = [(JANUARY, 3.673, 0.9), (dt.date(2020, 2, 15), 3.673, 0.8)]
    return table(spark, "obs_date date, usd_aed double, usd_eur double", quotes)


def test_facts_use_conformed_dimensions_with_unknown_members(spark, tmp_path, rates):
    model = DashboardModel(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        model.tables()
    sales_df = valuations(spark, {}, {"actual_worth": 734_000.0}, {"area_name_en": " "})
    listings_df = listings(
        spark,
        {"location": "MARINA ", "posted_date": "2020-01-09"},
        {"location": "MARINA ", "posted_date": "2020-03-09"},
        {"location": None, "posted_date": "2020-02-30"},
        {"location": "", "posted_date": None},
        {"posted_date": "2020-02-29"},
    )
    model.refresh(sales_df, listings_df, rates)

    tables = model.tables()
    assert collect_sorted_by_id(tables[SALES], "area_key", "month_key") == [
        (1, 202001),
        (1, 202001),
        (0, 202001),
    ]
    assert collect_sorted_by_id(tables[LISTINGS], "month_key") == [202001, 0, 0, 202002]
    assert tables[MONTHS].columns == ["month_key", "month_start", "usd_aed", "usd_eur"]
    approx = pytest.approx
    assert rows(model.by_area_and_month(), by=["area_key", "month_start"]) == [
        (0, None, None, 0, None, 2, approx(30_000), None),
        (0, None, JANUARY, 1, approx(100_000), 0, None, 0.9),
        (1, "Marina", JANUARY, 2, approx(150_000), 1, approx(30_000), 0.9),
        (1, "Marina", FEBRUARY, 0, None, 1, approx(30_000), None),
    ]


def test_refresh_preserves_surrogate_keys_and_does_not_publish_on_failure(
    spark, tmp_path, rates, monkeypatch
):
    model = DashboardModel(spark, str(tmp_path))

    def refresh(*areas):
        sales_df = valuations(spark, *({"area_name_en": area} for area in areas))
        return model.refresh(sales_df, listings(spark), rates)

    first_folder = refresh("Marina", "Palm")
    with monkeypatch.context() as patch, pytest.raises(ReferentialIntegrityError):
        patch.setattr(
            dashboard, "_area_dimension", lambda cells, existing_areas: existing_areas
        )
        refresh("Creek")
    assert model.published_folder() == first_folder

    refresh("Palm", "Barsha")
    tables = model.tables()
    expected_areas = [(0, None), (1, "Marina"), (2, "Palm"), (3, "Barsha")]
    assert rows(tables[AREAS], by=["area_key"]) == expected_areas
    assert collect_sorted_by_id(tables[SALES], "area_key") == [2, 3]


@pytest.mark.parametrize("month_keys", [[], [0, 0]])
def test_fact_row_must_match_exactly_one_month_dimension_row(spark, month_keys):
    facts = table(spark, "area_key long, month_key int", [(1, 0)])
    tables = {
        SALES: facts.limit(0),
        LISTINGS: facts,
        AREAS: facts.select("area_key"),
        MONTHS: table(spark, "month_key int", [(key,) for key in month_keys]),
    }
    with pytest.raises(ReferentialIntegrityError, match="month_key 0 "):
        check_referential_integrity(tables)
