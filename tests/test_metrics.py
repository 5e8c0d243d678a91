from math import nan

import pytest
from pyspark.sql import functions as F

from parcelworks.operators.frames import null_counts
from parcelworks.operators.metrics import RunMetrics, RowCounter
from parcelworks.plans.jobs import publish_rentals
from parcelworks.rentals.cleaning import city_rentals, distinct_rentals
from parcelworks.sales.cleaning import InstrumentedSales, clean_sales, incomplete_sales
from tests.helpers import physical_plan, read_csv_parts, rows, table, valuations


def write(df):
    df.write.format("noop").mode("append").save()


def count_started_jobs(spark):
    return len(spark.sparkContext.statusTracker().getJobIdsForGroup("metered"))


def test_metrics_are_collected_during_write_without_extra_jobs(spark):
    data = [(1, nan, "a"), (2, None, None), (3, 1.0, ""), (4, 2.0, None)]
    df = table(spark, "id int, x double, `a.b` string", data)
    metrics = RunMetrics(spark)
    observed_df = metrics.watch(
        "late", metrics.watch("raw", df, ignore=["ID"]).filter("id > 2")
    )
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", "metered")
    try:
        write(observed_df)
        report = metrics.report()
        assert count_started_jobs(spark) == 1
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert metrics.null_counts("raw") == dict(rows(null_counts(df.drop("id"))))
    assert rows(report) == [
        ("raw", "x", 4, 2),
        ("raw", "a.b", 4, 2),
        ("late", "id", 2, 0),
        ("late", "x", 2, 0),
        ("late", "a.b", 2, 1),
    ]


@pytest.mark.parametrize(
    "condition", ["false", "id < 0"], ids=["when planned", "when run"]
)
def test_row_counter_returns_zero_for_empty_dataframe(spark, condition):
    counter = RowCounter(spark.range(9).filter(condition).distinct(), F.col("id") > 3)
    write(counter.rows)
    assert counter.counts() == [0, 0]


def test_instrumented_sales_match_clean_sales_and_collect_metrics_after_last_shuffle(
    spark,
):
    edge_cases = [
        {"instance_date": "soon"},
        {"instance_date": None},
        {"property_type_en": "Land"},
    ]
    raw = valuations(
        spark, {}, *edge_cases, {"actual_area": nan, "row_status_code": "ENTERED"}
    )
    sales = InstrumentedSales(raw)
    assert rows(sales.rows) == rows(clean_sales(raw))
    assert rows(sales.incomplete) == rows(incomplete_sales(raw)) != []
    assert sales.report_misfit_dates() == 1
    assert [
        sales.metrics.row_count(s) for s in ("built_properties", "clean_sales")
    ] == [4, 2]
    assert sales.metrics.null_counts("clean_sales")["worth_per_sqft"] == 1
    final_plan = physical_plan(sales.rows).partition("== Initial Plan ==")[0]
    assert "CollectMetrics" not in final_plan.partition("Exchange")[2]


def test_rental_job_null_counts_match_full_scan(spark, awkward_market, tmp_path):
    listings = spark.read.parquet(f"{awkward_market}/rental_listings.parquet")
    publish_rentals(listings, str(tmp_path))
    _, reported = read_csv_parts(tmp_path / "reports/rental_null_counts")
    expected = null_counts(distinct_rentals(city_rentals(listings)).drop("row_id"))
    assert {name: int(count) for name, count in reported} == dict(rows(expected))
