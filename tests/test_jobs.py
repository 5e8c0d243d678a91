import datetime as dt

import pytest
from pyspark.errors import AnalysisException

from parcelworks import cli
from parcelworks.changes.register import PriceSummary
from parcelworks.fx.exchange_rates import MissingSeriesError
from parcelworks.plans.jobs import query_saved_tables, run_sales_job
from parcelworks.plans.refresh import OUTPUTS, MarketRefresh
from parcelworks.streaming.feeds import DailyStatusCounts
from tests.helpers import (
    change,
    changes,
    read_csv_parts,
    rows,
    run_command,
    valuations,
    write_files,
)

AS_OF = dt.date(2025, 5, 15)
SALES_HEADER = (
    "instance_date,property_type_en,property_sub_type_en,area_name_en,actual_worth\n"
)


def test_sales_job_rerun_overwrites_only_its_own_outputs(spark, tmp_path):
    out = tmp_path / "out"
    write_files(out, {"notes.txt": "mine"})
    first = {
        "a.csv": SALES_HEADER
        + "2019-01-31,Unit,Flat,bay,1\n2019-01-31,Unit,Flat,bay,1,extra"
    }
    run_sales_job(spark, write_files(tmp_path / "first", first), str(out))
    assert rows(spark.read.parquet(str(out / "malformed_valuations")), "record_no") == [
        2
    ]

    second = {
        "b.csv": SALES_HEADER + "3/4/2020,Unit,Flat,bay,734",
        "a.csv": SALES_HEADER + "13/4/2020,Unit,Flat,BAY ,367",
    }
    run_command(spark, "sales", write_files(tmp_path / "second", second), out)
    dates = rows(spark.table("sales_data"), "instance_date", by=["actual_worth"])
    assert dates == ["04/13/2020", "04/03/2020"]
    assert read_csv_parts(out / "reports/avg_price_by_year_area")[1] == [
        ["2020", "Bay", "150.0"]
    ]
    assert spark.read.parquet(str(out / "malformed_valuations")).isEmpty()
    assert (out / "notes.txt").read_text() == "mine"


def test_single_file_export_preserves_headers_and_unknown_columns(spark, tmp_path):
    header = (
        "Agent no.,Rent,Rent_per_sqft,Beds,Baths,Type,Furnishing,Purpose,Location,City,Frequency,"
        "Rent_category,Latitude,Longitude"
    )
    template = "007,{},36.7,0,2,villa,NA,for rent,bay,Dubai,yearly,high,25.0,55.0,{}"
    lines = [
        template.format(rent, day)
        for day, rent in enumerate([367_000, 110_100, 110_100, 5])
    ]
    write_files(tmp_path, {"export.csv": "\n".join([f"{header},Posted_date", *lines])})
    run_command(
        spark, "rentals", tmp_path / "export.csv", tmp_path / "out", "--all-columns"
    )
    saved_header, records = read_csv_parts(tmp_path / "out/clean_rentals_csv")
    assert saved_header == ["", *header.split(","), "rent_per_bed", "rent_per_bath"]
    assert [record[:3] for record in records] == [
        ["1", "007", "30000.0"],
        ["2", "007", "100000.0"],
    ]
    assert ["Furnishing", "2"] in read_csv_parts(
        tmp_path / "out/reports/rental_null_counts"
    )[1]


def test_failed_refresh_resumes_and_new_refresh_overwrites_all_outputs(
    spark, data_root, tmp_path
):
    def make_refresh(refresh_id, as_of):
        return MarketRefresh(
            spark, str(data_root / "sf0.001"), str(tmp_path), refresh_id, as_of
        )

    def list_part_files():
        return {path for name in OUTPUTS for path in (tmp_path / name).glob("part-*")}

    with pytest.raises(MissingSeriesError):
        make_refresh("may", dt.date(1990, 1, 1)).run()
    assert not (tmp_path / "monthly_fx_csv").exists()
    published = list_part_files()

    resumed = make_refresh("may", AS_OF)
    assert resumed.run() == ["monthly_fx_csv"] and published < list_part_files()
    assert [resumed.published_by(name) for name in OUTPUTS] == [1, 1, 1, 1, 2]
    counts = dict(rows(resumed.report(), "output_name", "row_count"))

    new_refresh = make_refresh("june", AS_OF)
    assert new_refresh.run() == list(OUTPUTS) and not published & list_part_files()
    assert rows(new_refresh.report()) == [(name, counts[name], 1) for name in OUTPUTS]


def test_refresh_does_not_overwrite_unmanaged_directory(spark, data_root, tmp_path):
    write_files(tmp_path, {"rental_data/mine.txt": "mine"})
    with pytest.raises(FileExistsError):
        run_command(
            spark,
            "refresh",
            data_root / "sf0.001",
            tmp_path,
            "--id",
            "a",
            "--only",
            "rental_data",
        )
    assert (tmp_path / "rental_data/mine.txt").exists()


def test_reports_are_listed_and_run_by_name(spark, data_root, tmp_path, capsys):
    cli.main(["list"])
    assert "average_rent: The city's average" in capsys.readouterr().out
    out = tmp_path / "report"
    run_command(
        spark, "report", data_root / "sf0.001", out, "--name", "average_rent", "--csv"
    )
    assert read_csv_parts(out)[0] == ["average_rent_per_year"]


def test_change_feed_commands_share_input_directory(spark, tmp_path):
    export_dir = str(tmp_path / "export")
    feed_dir = str(tmp_path / "inbox")
    valuations(spark, {}).write.parquet(export_dir)
    changes(spark, change(1, 0, actual_worth=734_000.0)).write.parquet(feed_dir)
    run_command(spark, "changes", export_dir, tmp_path / "register", "--batch", 0)
    run_command(spark, "changes", feed_dir, tmp_path / "register", "--batch", 1)
    run_command(
        spark, "stream", feed_dir, tmp_path / "counts", "--job", "status-counts"
    )
    run_command(spark, "alerts", feed_dir, tmp_path / "watch", "--export", export_dir)
    summary = PriceSummary(spark, str(tmp_path / "register")).read()
    assert rows(summary, "average_sales_price") == [200_000]
    assert rows(
        DailyStatusCounts(spark, str(tmp_path / "counts")).read(), "changes"
    ) == [1]
    assert rows(spark.read.parquet(str(tmp_path / "watch/alerts")), "price_ratio") == [
        2
    ]


def test_sales_job_applies_options_reports_skipped_input_and_supports_sql_queries(
    spark, tmp_path, caplog
):
    header = SALES_HEADER.replace("\n", ",actual_area,row_status_code\n")
    lines = (
        "2020/01/31,Unit,Flat,bay,367,0,ENTERED\n2020-01-31,Unit,Flat,bay,1,1,COMPLETED"
    )
    files = {
        "a.csv": header + lines,
        "may/_b.csv": header + lines,
        "c.csv": "x;y\n1;2",
        "_SUCCESS": "",
    }
    out = tmp_path / "out"
    options = (
        "--single-file",
        "--null-for-zero-area",
        "--date-layouts",
        "yyyy-MM-dd",
        "yyyy/MM/dd",
    )
    run_command(spark, "sales", write_files(tmp_path / "in", files), out, *options)
    assert (out / "clean_sales.csv").read_text().splitlines()[1:] == [
        "1,,,01/31/2020,Entered,Unit,Flat,Bay,100.0,0.0,,"
    ]
    assert "1 dates do not fit the layout 'yyyy/MM/dd'" in caplog.text
    assert read_csv_parts(out / "reports/incomplete_sales")[1] == [
        [
            "1",
            "",
            "",
            "01/31/2020",
            "ENTERED",
            "Unit",
            "Flat",
            "bay",
            "367.0",
            "0.0",
            "",
        ]
    ]
    counts = read_csv_parts(out / "reports/sales_category_counts")[1]
    assert ["not_land", "property_type_en", "Unit", "2"] in counts
    skipped = rows(
        spark.read.parquet(str(out / "unread_files_of_valuations")), by=["file_path"]
    )
    assert [(path.rpartition("/in/")[2], reason) for path, reason in skipped] == [
        ("c.csv", "no_known_column"),
        ("may/_b.csv", "hidden_name"),
    ]

    spark.sql("DROP TABLE sales_data")
    statement = (
        "SELECT actual_worth FROM sales_data WHERE year = ? AND area_name_en = ?"
    )
    query_args = "--statement", statement, "--values", '[2020, "Bay"]'
    run_command(spark, "sql", out, tmp_path / "answer", *query_args)
    assert read_csv_parts(tmp_path / "answer") == (["actual_worth"], [["100.0"]])
    with pytest.raises(AnalysisException):
        query_saved_tables(
            spark, str(out), "INSERT INTO sales_data SELECT * FROM sales_data"
        )
    with pytest.raises(FileNotFoundError):
        query_saved_tables(spark, str(tmp_path), statement)
