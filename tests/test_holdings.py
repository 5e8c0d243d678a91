import datetime as dt
import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from parcelworks.market import holdings
from parcelworks.market.sql import HOLDING_CASH_FLOWS
from parcelworks.plans.jobs import query_saved_tables
from parcelworks.sales.cleaning import prepare_dated_sales
from parcelworks.sources.saved_tables import SavedTables
from tests.comparison import duckdb_frame
from tests.helpers import (
    collect_sorted_by_id,
    physical_plan,
    rows,
    run_command,
    table,
    valuations,
)

AMOUNTS = st.floats(1e-100, 1e100)
RENT_INDEX_SCHEMA = "segment string, month_start date, monthly_rent_aed bigint"
CASH_FLOWS_SQL = f"""
SELECT row_id, flow.* FROM holdings, LATERAL cash_flows({", ".join(holdings.HOLDING_TERM_COLUMNS)}) AS flow
"""


def bisected(cost, income):
    """Return the log of the monthly IRR factor (where NPV is zero), found by bisection."""
    low = -1500.0
    high = 1500.0
    months = np.arange(1, len(income) + 1)
    with np.errstate(divide="ignore"):
        log_income = np.log(income)
    for _ in range(80):
        mid = (low + high) / 2
        is_below_root = np.logaddexp.reduce(log_income - months * mid) > math.log(cost)
        low, high = (mid, high) if is_below_root else (low, mid)
    return low


@given(
    st.lists(
        st.tuples(AMOUNTS, st.lists(st.just(0.0) | AMOUNTS, max_size=40), AMOUNTS),
        min_size=1,
        max_size=4,
    )
)
@settings(deadline=None)
def test_irr_solver_matches_bisection_for_any_gain_or_loss(deals):
    costs = [cost for cost, *_ in deals]
    incomes = [[*rents, sale] for _, rents, sale in deals]
    months = np.array([*map(len, incomes)])
    factors = holdings.solve_monthly_irr_factors(
        np.array(costs), months, np.concatenate(incomes)
    )
    assert np.log(factors) == pytest.approx([*map(bisected, costs, incomes)], abs=1e-9)


@pytest.fixture(scope="module")
def saved(spark, tmp_path_factory):
    """Save one holding, a flat bought at half the month's average price; no other sales qualify."""

    def make_sale(property_id, day, usd, subtype="Flat"):
        fields = {"actual_worth": usd * 3.67, "property_sub_type_en": subtype}
        return {"property_id": property_id, "instance_date": day, **fields}

    raw = valuations(
        spark,
        make_sale(1, "2019-11-30", 1000),
        make_sale(1, "2020-03-01", 1100, "Office"),
        make_sale(2, "2019-11-01", 3000),
        make_sale(3, "2021-05-01", 500),
        make_sale(3, "2021-05-31", 600),
        make_sale(4, "2019-11-01", 500, "Office"),
        make_sale(4, "2022-01-01", 900),
    )
    rents = [
        (dt.date(2020, 1, 1), 367),
        (dt.date(2020, 2, 1), 0),
        (dt.date(2020, 3, 1), 734),
    ]
    index = [("apartments", *row) for row in rents] + [
        ("villas", dt.date(2019, 1, 1), 9999)
    ]
    tables = SavedTables(spark, str(tmp_path_factory.mktemp("holdings")))
    holdings.save_holdings(
        tables, prepare_dated_sales(raw), table(spark, RENT_INDEX_SCHEMA, index)
    )
    return tables


def test_udtf_expands_saved_holding_into_expected_cash_flows(spark, saved):
    flows = query_saved_tables(spark, saved.folder, CASH_FLOWS_SQL)
    assert rows(flows, by=["month_no"]) == [
        (2, 0, dt.date(2019, 11, 1), 0, pytest.approx(-1000)),
        (2, 1, dt.date(2019, 12, 1), 0, 0),
        (2, 2, dt.date(2020, 1, 1), pytest.approx(50), pytest.approx(50)),
        (2, 3, dt.date(2020, 2, 1), pytest.approx(50), pytest.approx(50)),
        (2, 4, dt.date(2020, 3, 1), pytest.approx(100), pytest.approx(1200)),
    ]
    assert "ArrowEvalPythonUDTF" in physical_plan(
        flows
    ) and "Exchange" not in physical_plan(flows)

    returns = holdings.holding_returns(
        saved.read("holdings"), saved.read("segment_rents")
    )
    ((income, factor),) = rows(returns, "rent_income", "monthly_factor")
    assert income == pytest.approx(200)
    assert 50 / factor**2 + 50 / factor**3 + 1200 / factor**4 == pytest.approx(
        1000, rel=1e-12
    )


def test_udtf_accepts_overridden_terms_and_emits_no_rows_for_null_terms(spark, saved):
    what_if_sql = """
        SELECT hoped, count(month_no), round(sum(cash_flow))
        FROM (SELECT *, explode(array(?, NULL)) AS hoped FROM holdings),
            LATERAL cash_flows(segment, bought_on, 5, purchase_price, hoped, rent_share)
        GROUP BY hoped
    """
    actual = query_saved_tables(spark, saved.folder, what_if_sql, [2000])
    assert rows(actual) == [(2000, 6, 1300)]


def test_holding_returns_match_reference_sql_cash_flows(spark, any_market):
    flows = duckdb_frame(
        f"FROM ({HOLDING_CASH_FLOWS}) ORDER BY row_id, month_no", any_market
    )
    expected = [
        (
            row_id,
            len(group) - 1,
            pytest.approx(group.rent.sum(), rel=1e-9),
            pytest.approx(
                math.exp(bisected(-group.cash_flow.iloc[0], group.cash_flow.values[1:]))
            ),
        )
        for row_id, group in flows.groupby("row_id")
    ]
    actual = holdings.run_holding_period_returns(spark, any_market)
    assert (
        collect_sorted_by_id(
            actual, "row_id", "months", "rent_income", "monthly_factor"
        )
        == expected
    )


def test_cli_saves_holdings_and_returns(spark, data_root, tmp_path):
    run_command(spark, "holdings", data_root / "sf0.001", tmp_path)
    tables = SavedTables(spark, str(tmp_path))
    assert tables.names() == ["holding_returns", "holdings", "segment_rents"]
    assert tables.read("holding_returns").count() == tables.read("holdings").count() > 0
