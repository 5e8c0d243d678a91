import datetime as dt
import logging
from math import inf, nan

import pytest
from pyspark.sql import functions as F

from parcelworks.fx.exchange_rates import MissingSeriesError, build_usd_rates
from parcelworks.market.returns import convert_sales_to_buyer_currencies
from parcelworks.plans.jobs import run_fx_download_job, run_fx_job
from parcelworks.sales.cleaning import prepare_dated_sales
from parcelworks.sources.tables import SCHEMAS
from tests.helpers import (
    collect_sorted_by_id,
    read_csv_parts,
    rows,
    table,
    valuations,
    write_files,
)

JANUARY, FEBRUARY, MARCH = (dt.date(2010, month, 1) for month in (1, 2, 3))
# Published monthly averages for January 2010 and the expected row in the rate table.
QUOTES = {
    "EXUSEU": 1.4266,
    "EXUSUK": 1.6158,
    "EXJPUS": 91.1011,
    "EXCAUS": 1.0438,
    "EXSZUS": 1.0345,
    "EXUSAL": 0.9127,
    "EXINUS": 45.8944,
    "EXCHUS": 6.8269,
}
HEADER = "Date,Year,Month,USD_AED,USD_EUR,USD_GBP,USD_JPY,USD_CAD,USD_CHF,USD_AUD,USD_INR,USD_CNY"
LINE = (
    "1/1/10,2010,January,3.673,0.7009673349221925,0.6188884762965714,91.1011,1.0438,1.0345,"
    "1.095650268434316,45.8944,6.8269"
)


def observations(spark, *extra_rows):
    quotes = [(series, JANUARY, value, 1) for series, value in QUOTES.items()]
    records = [
        (*row[:3], dt.datetime(2024, 1, row[3])) for row in (*quotes, *extra_rows)
    ]
    return table(spark, SCHEMAS["fx_observations"], records)


def test_output_matches_published_format(spark, tmp_path, caplog):
    with caplog.at_level(logging.INFO, "parcelworks"):
        run_fx_job(observations(spark), str(tmp_path))
    assert read_csv_parts(tmp_path / "monthly_fx_csv") == (
        HEADER.split(","),
        [LINE.split(",")],
    )
    assert "saved 1 rows" in caplog.text


def test_output_is_sorted_chronologically_not_lexicographically(spark, tmp_path):
    months = [
        dt.date(year, month, 1) for year in (2010, 2011) for month in range(1, 13)
    ]
    run_fx_job(
        observations(spark, *(("EXJPUS", m, 1.0, 2) for m in months[::-1])),
        str(tmp_path),
    )
    _, records = read_csv_parts(tmp_path / "monthly_fx_csv")
    assert [record[0] for record in records] == [f"{m.month}/1/{m:%y}" for m in months]


def test_uses_latest_download_and_leaves_missing_rates_null(spark):
    observations_df = observations(
        spark,
        ("EXJPUS", JANUARY, nan, 2),
        ("EXUSEU", FEBRUARY, 0.0, 3),
        ("EXUSEU", FEBRUARY, 2.0, 2),
        ("EXUSEU", dt.date(2010, 2, 2), 2.0, 2),
    )
    rates = build_usd_rates(observations_df, as_of=dt.date(2010, 2, 20))
    assert rows(rates, "usd_eur", "usd_jpy", by=["obs_date"]) == [
        (1 / 1.4266, None),
        (inf, None),
    ]


def test_missing_series_raises_and_preserves_previous_output(spark, tmp_path):
    run_fx_job(observations(spark), str(tmp_path))
    with pytest.raises(MissingSeriesError, match="EXCAUS, EXCHUS"):
        run_fx_job(
            observations(spark).filter(~F.col("series_id").startswith("EXC")),
            str(tmp_path),
        )
    assert read_csv_parts(tmp_path / "monthly_fx_csv")[1] == [LINE.split(",")]


def test_fx_job_runs_on_downloaded_files(spark, tmp_path):
    files = {
        f"series_id={s}/2.csv": f"DATE,{s}\n2010-01-01,{v}\n" for s, v in QUOTES.items()
    }
    files["series_id=EXJPUS/1.csv"] = "DATE,EXJPUS\n2010-01-01,1\n"
    run_fx_download_job(spark, write_files(tmp_path / "in", files), str(tmp_path))
    assert read_csv_parts(tmp_path / "monthly_fx_csv")[1] == [LINE.split(",")]


def test_conversion_forward_fills_last_valid_rate_per_currency(spark):
    observations_df = observations(
        spark, ("EXJPUS", FEBRUARY, 0.0, 1), ("EXJPUS", MARCH, 80.0, 1)
    )
    days = ["2009-12-31", "2010-02-28", "2010-03-01", "2030-01-01"]
    raw = valuations(
        spark, *({"instance_date": day, "actual_worth": 3.67} for day in days)
    )
    converted = convert_sales_to_buyer_currencies(
        prepare_dated_sales(raw), build_usd_rates(observations_df)
    )
    assert collect_sorted_by_id(converted, "worth_jpy", "worth_cad") == [
        (None, None),
        (91.1011, 1.0438),
        (80.0, 1.0438),
        (80.0, 1.0438),
    ]
