"""Monthly cash flows and internal rate of return (IRR) on properties bought, rented and resold.

A *holding* runs from one sale of a flat or villa to its next sale in a later month. The purchase
price is paid in month 0, rent is received in each of the following ``months``, and the sale price
is received with the final rent. The property's rent is its segment's index rent times its
``rent_share``: the purchase price divided by the segment's average price in the purchase month.

Each holding is expanded inside the task that reads it, so the monthly rows are never shuffled.
"""

import datetime as dt
import sys
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelworks.currencies import AED_PER_USD
from parcelworks.functions import month_index
from parcelworks.market.returns import (
    SUBTYPE_SEGMENTS,
    aggregate_monthly_segment_prices,
    map_to_segment,
)
from parcelworks.sales.cleaning import prepare_dated_sales
from parcelworks.sales.trends import with_previous_sale
from parcelworks.sources.rent_index import validate_index_lines
from parcelworks.sources.saved_tables import SavedTables
from parcelworks.workspace import new_scratch_path

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

HOLDINGS_TABLE = "holdings"
RENTS_TABLE = "segment_rents"
RETURNS_TABLE = "holding_returns"
# The columns that determine a holding's cash flows, in SQL argument order.
HOLDING_TERM_COLUMNS = (
    "segment",
    "bought_on",
    "months",
    "purchase_price",
    "sale_price",
    "rent_share",
)

# Approximate number of holding months that a task expands at a time.
_BLOCK_MONTHS = 2**20
_TOLERANCE = 1e-12


def segment_rents(rent_index: DataFrame, aed_per_usd: float = AED_PER_USD) -> DataFrame:
    """Return the positive ``monthly_rent`` of flats and villas in USD, by ``month_start``."""
    rent_aed = F.col("monthly_rent_aed")
    valid_rents = rent_index.filter(
        (rent_aed > 0) & F.col("segment").isin(*SUBTYPE_SEGMENTS.values())
    )
    return valid_rents.select(
        "segment", "month_start", (rent_aed / aed_per_usd).alias("monthly_rent")
    )


def holdings(sales: DataFrame) -> DataFrame:
    """Return ``HOLDING_TERM_COLUMNS`` per holding, with the resale's ``row_id, property_id``."""
    bought_on = F.col("previous.sale_date")
    months = month_index("sale_date") - month_index(bought_on)
    sale_pairs = with_previous_sale(sales, ["property_sub_type_en"]).select(
        "row_id",
        "property_id",
        map_to_segment(F.col("previous.property_sub_type_en"), SUBTYPE_SEGMENTS),
        bought_on.alias("bought_on"),
        F.trunc(bought_on, "month").alias("month_start"),
        months.alias("months"),
        F.col("previous.actual_worth").alias("purchase_price"),
        F.col("actual_worth").alias("sale_price"),
    )
    # Small enough to broadcast: one row per month for each of two segments.
    segment_prices = F.broadcast(aggregate_monthly_segment_prices(sales))
    return (
        sale_pairs.filter(F.col("months") > 0)
        .join(segment_prices, ["segment", "month_start"])
        .withColumn(
            "rent_share", F.col("purchase_price") / F.col("average_sales_price")
        )
        .select("row_id", "property_id", *HOLDING_TERM_COLUMNS)
    )


@dataclass(frozen=True)
class RentCurves:
    """Rent index time series per segment: observed months in ascending order and their rents."""

    curves: dict[str, tuple[np.ndarray, np.ndarray]]

    def at(self, segment: str, months: np.ndarray) -> np.ndarray:
        """Return the rent as of each month (inclusive), or 0 before the first observation."""
        observed_months, rents = self.curves.get(segment, (months[:0], []))
        return np.append(0.0, rents)[observed_months.searchsorted(months, "right")]


def collect_rent_curves(rents: DataFrame) -> RentCurves:
    """Collect ``segment_rents`` to the driver. Its size is bounded by the number of months."""
    points = F.sort_array(F.collect_list(F.struct("month_start", "monthly_rent")))
    curves = (
        rents.groupBy("segment")
        .agg(points["month_start"], points["monthly_rent"])
        .collect()
    )
    return RentCurves(
        {
            name: (np.array(months, "datetime64[M]"), np.array(rent))
            for name, months, rent in curves
        }
    )


def solve_monthly_irr_factors(
    costs: np.ndarray, months: np.ndarray, income: np.ndarray
) -> np.ndarray:
    """Solve for each holding's monthly factor g = 1 + IRR, at which discounted income equals cost.

    ``income`` concatenates each holding's amounts for months 1 to ``months``. The log of the
    present value is convex and decreasing in log g, so Newton's method converges from any starting
    point. Working in log space avoids overflow and underflow on extreme amounts.
    """
    starts = months.cumsum() - months
    holding_idx = np.repeat(np.arange(len(months)), months)
    month_no = np.arange(len(income)) - starts[holding_idx] + 1
    with np.errstate(divide="ignore", over="ignore"):
        log_returns, log_factors = np.log(income) - np.log(costs)[
            holding_idx
        ], np.zeros(len(costs))
        while True:
            log_discounted = log_returns - month_no * log_factors[holding_idx]
            maxima = np.maximum.reduceat(log_discounted, starts)
            weights = np.exp(log_discounted - maxima[holding_idx])
            totals = np.add.reduceat(weights, starts)
            steps = (
                (maxima + np.log(totals))
                * totals
                / np.add.reduceat(weights * month_no, starts)
            )
            log_factors += steps
            if not (np.abs(steps) > _TOLERANCE).any():
                return np.exp(log_factors)


def holding_returns(holdings_df: DataFrame, rents: DataFrame) -> DataFrame:
    """Add ``rent_income`` and ``monthly_factor`` (1 + monthly IRR) to each holding."""
    rent_curves = collect_rent_curves(rents)

    def solve(
        segment, bought_on, months, purchase_price, sale_price, rent_share
    ) -> pa.Array:
        ends = months.cumsum()
        holding_idx = np.repeat(np.arange(len(months)), months)
        month_no = np.arange(ends[-1]) - (ends - months)[holding_idx] + 1
        dates = bought_on.astype("datetime64[M]")[holding_idx] + month_no
        income = np.zeros(ends[-1])
        for name in rent_curves.curves:
            mask = (segment == name)[holding_idx]
            income[mask] = (
                rent_curves.at(name, dates[mask]) * rent_share[holding_idx[mask]]
            )
        rent_income = np.add.reduceat(income, ends - months)
        income[ends - 1] += sale_price
        factors = solve_monthly_irr_factors(purchase_price, months, income)
        return pa.StructArray.from_arrays(
            [rent_income, factors], ["rent_income", "monthly_factor"]
        )

    def solve_in_blocks(*columns: pa.Array) -> pa.Array:
        terms = [column.to_numpy(zero_copy_only=False) for column in columns]
        block_ids = (
            terms[HOLDING_TERM_COLUMNS.index("months")].cumsum() // _BLOCK_MONTHS
        )
        block_ranges = pairwise(
            [0, *np.flatnonzero(np.diff(block_ids)) + 1, len(block_ids)]
        )
        return pa.concat_arrays(
            [solve(*(term[a:b] for term in terms)) for a, b in block_ranges]
        )

    returns = F.arrow_udf(solve_in_blocks, "rent_income double, monthly_factor double")(
        *HOLDING_TERM_COLUMNS
    )
    return holdings_df.withColumn("earned", returns).select(
        *holdings_df.columns, "earned.*"
    )


def register_cash_flows(spark: SparkSession, rents: DataFrame) -> None:
    """Register the ``cash_flows`` UDTF, which expands each holding into one row per month::

        SELECT row_id, flow.* FROM holdings, LATERAL cash_flows(
            segment, bought_on, months, purchase_price, sale_price, rent_share) AS flow

    The output columns are ``month_no, month_start, rent, cash_flow``. Arguments may be
    hypothetical, such as a target sale price. If any argument is null, no rows are returned.
    """
    rent_curves = collect_rent_curves(rents)

    class CashFlows:
        def eval(
            self,
            segment: str,
            bought_on: dt.date,
            months: int,
            purchase_price: float,
            sale_price: float,
            rent_share: float,
        ) -> Iterator[tuple[int, dt.date, float, float]]:
            if None in (
                segment,
                bought_on,
                months,
                purchase_price,
                sale_price,
                rent_share,
            ):
                return
            dates = np.datetime64(bought_on, "M") + np.arange(months + 1)
            rent = rent_curves.at(segment, dates) * float(rent_share)
            rent[:1] = 0
            flows = rent.copy()
            flows[:1] -= float(purchase_price)
            flows[-1:] += float(sale_price)
            yield from zip(
                range(months + 1), dates.tolist(), rent.tolist(), flows.tolist()
            )

    schema = "month_no int, month_start date, rent double, cash_flow double"
    spark.udtf.register(
        "cash_flows", F.udtf(CashFlows, returnType=schema, useArrow=True)
    )


def save_holdings(
    tables: SavedTables, sales: DataFrame, rent_index: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Overwrite and return ``holdings`` and ``segment_rents``, the inputs to ``cash_flows``."""
    return (
        tables.replace(HOLDINGS_TABLE, holdings(sales)),
        tables.replace(RENTS_TABLE, segment_rents(rent_index)),
    )


# Job entry points.


def publish_holdings(spark: SparkSession, data_dir: str, output_dir: str) -> DataFrame:
    """Overwrite the ``save_holdings`` tables and ``holding_returns``, and return the latter."""
    valuations = spark.read.parquet(f"{data_dir}/valuations.parquet")
    rent_index, _ = validate_index_lines(
        spark.read.parquet(f"{data_dir}/rent_index.parquet")
    )
    tables = SavedTables(spark, output_dir)
    returns = holding_returns(
        *save_holdings(tables, prepare_dated_sales(valuations), rent_index)
    )
    output_columns = "row_id", "property_id", "months", "rent_income", "monthly_factor"
    return tables.replace(RETURNS_TABLE, returns.select(*output_columns))


def run_holding_period_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rental income and monthly IRR of every resold flat or villa."""
    return publish_holdings(spark, data_dir, new_scratch_path(spark, "holdings"))
