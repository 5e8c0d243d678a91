"""Tests for undeclared CSV columns: inferring their types or storing them as extra fields."""

import csv
import datetime as dt
import io
import random

import pytest
from pyspark.sql import functions as F

from parcelworks.plans.jobs import query_saved_tables
from parcelworks.sources.extra_fields import (
    summarize_extra_field_usage,
    explode_extra_fields,
    save_with_extra_fields,
)
from parcelworks.sources.inference import ColumnTypeStats, load_csv_table, try_parse_as
from parcelworks.sources.saved_tables import SavedTables
from tests.helpers import (
    DEFAULT_LISTING,
    rows,
    run_command,
    table,
    task_counts,
    write_files,
)


def as_csv(header, records):
    buffer = io.StringIO()
    csv.writer(buffer).writerows(
        [header, *([record[name] for name in header] for record in records)]
    )
    return buffer.getvalue()


@pytest.mark.parametrize(
    "kind, readable, unreadable",
    [
        (
            "bigint",
            {"007": 7, "+5": 5, "-0": 0, str(-(2**63)): -(2**63)},
            ["1.0", "1e3", " 1", "1\n", "٣", "1L", "-", str(2**63)],
        ),
        (
            "double",
            {"1.": 1.0, "-.5": -0.5, "2E-1": 0.2, str(2**63): 2.0**63},
            ["1,200", "12d", "0x1p3", "inf", "Infinity", ".", "1e", "1 "],
        ),
        (
            "date",
            {"2024-02-29": dt.date(2024, 2, 29)},
            [
                "2023-02-29",
                "2024-1-5",
                "2024-01-05 10:00:00",
                " 2024-01-05",
                "0000-01-01",
                "2024",
            ],
        ),
    ],
)
def test_parses_only_plain_numbers_and_valid_dates(spark, kind, readable, unreadable):
    input_df = table(
        spark, "text string", [(text,) for text in [*readable, *unreadable]]
    )
    actual = rows(input_df, "text", try_parse_as(F.col("text"), kind))
    assert dict(actual) == readable | dict.fromkeys(unreadable)


def test_type_threshold_is_inclusive_and_bigint_requires_all_numbers_to_be_integers():
    assert (
        ColumnTypeStats("a", filled=100, bigint=7, double=7, date=0).type_at(0.07)
        == "bigint"
    )
    assert (
        ColumnTypeStats("a", filled=10, bigint=8, double=9, date=0).type_at(0.9)
        == "double"
    )
    assert (
        ColumnTypeStats("a", filled=11, bigint=0, double=0, date=9).type_at(0.9)
        == "string"
    )
    assert (
        ColumnTypeStats("a", filled=0, bigint=0, double=0, date=0).type_at(0.5)
        == "string"
    )


@pytest.mark.parametrize("n_files", [1, 7, 60])
def test_inferred_types_are_independent_of_file_split(spark, tmp_path, n_files):
    records = [
        {
            "N": i,
            "size": i,
            "day": dt.date(2024, 1, 1 + i % 28),
            "code": i,
            "blank": "NA",
        }
        for i in range(60)
    ]
    records[-1] |= {"size": 12.5, "code": "12b", "day": ""}
    rng = random.Random(n_files)
    columns = list(records[0])
    files = {
        f"{i}.csv": as_csv(rng.sample(columns, 5), records[i::n_files])
        for i in range(n_files)
    }
    loaded = load_csv_table(
        spark, write_files(tmp_path / "in", files), "typed", str(tmp_path)
    )
    expected = {
        "n": "bigint",
        "size": "double",
        "day": "date",
        "code": "string",
        "blank": "string",
    }
    assert loaded.types == expected == dict(loaded.table.drop("origin").dtypes)
    assert rows(
        spark.table("typed"), "n", "size", "day", "code", "blank", by=["n"]
    ) == [(r["N"], r["size"], r["day"] or None, str(r["code"]), None) for r in records]


def test_type_stats_count_numbers_and_dates_with_any_valid_leading_character(
    spark, tmp_path
):
    values = [
        "+1",
        "-2",
        "0",
        "9",
        ".5",
        "9e1",
        "9999-12-31",
        "/1",
        ":1",
        "*1",
        " 1",
        "e1",
    ]
    input_dir = write_files(tmp_path / "in", {"a.csv": "\n".join(["7", *values])})
    loaded = load_csv_table(spark, input_dir, "beginnings", str(tmp_path))
    assert loaded.evidence == [
        ColumnTypeStats("7", filled=12, bigint=4, double=6, date=1)
    ]


def test_reports_type_mismatches_and_malformed_records_and_overwrites_on_rerun(
    spark, tmp_path
):
    # Synthetic files with deliberately malformed records.
    files = {
        "file_id=1/a.csv": "Rent,Origin,a.b`c\n1,x,2024-01-01\n2,y,soon\n9999,z,,too many\n3,,\n",
        "file_id=2/b.csv": 'a.b`c,rent\n2024-03-01,"1,200"\n2024-02-01\n',
        "file_id=3/c.csv": "unused\n",
    }
    input_dir = write_files(tmp_path / "in", files)
    output_dir = str(tmp_path / "out")
    loaded = load_csv_table(spark, input_dir, "rents", output_dir, share=0.75)
    tables = SavedTables(spark, output_dir)
    assert sorted(rows(loaded.describe())) == [
        ("a.b`c", 4, "date", "string", 1, None, dt.date(2024, 3, 1)),
        ("origin", 2, "string", "string", 0, None, None),
        ("rent", 4, "bigint", "string", 1, 3.0, None),
        ("unused", 0, "string", "string", 0, None, None),
    ]
    columns = "file_id", "record_no", "column_name", "value"
    assert sorted(rows(tables.read("misfit_values_of_rents"), *columns)) == [
        (1, 2, "a.b`c", "soon"),
        (2, 1, "rent", "1,200"),
    ]
    assert rows(tables.read("malformed_rents"), "file_id", "record_no") == [(1, 3)]
    assert rows(loaded.table, "rent", by=["origin_"]) == [1, 2, 3, None, None]

    run_command(spark, "load", input_dir, output_dir, "--name", "rents")
    assert rows(tables.read("rents"), "rent", by=["origin_"]) == [
        "1",
        "2",
        "3",
        "1,200",
        None,
    ]
    assert tables.read("misfit_values_of_rents").isEmpty()


def test_loading_many_small_files_takes_about_one_task_per_core(spark, tmp_path):
    input_dir = write_files(
        tmp_path / "in", {f"file_id={n}/a.csv": f"n\n{n}" for n in range(600)}
    )
    with task_counts(spark) as tasks:
        loaded = load_csv_table(spark, input_dir, "many_files", str(tmp_path / "out"))
    assert rows(loaded.table, "n", "origin.file_id", by=["n"]) == [
        (n, n) for n in range(600)
    ]
    assert max(tasks) <= 2 * spark.sparkContext.defaultParallelism


def test_files_without_records_produce_empty_table(spark, tmp_path):
    input_dir = write_files(tmp_path / "in", {"a.csv": "", "b.csv": "\n"})
    loaded = load_csv_table(spark, input_dir, "nothing", str(tmp_path))
    assert loaded.table.isEmpty() and loaded.describe().isEmpty()
    with pytest.raises(ValueError, match="share"):
        load_csv_table(spark, input_dir, "nothing", str(tmp_path), share=0)


def test_job_passes_through_undeclared_columns_with_inferred_types(spark, tmp_path):
    listings = [
        DEFAULT_LISTING | {"Floor no.": n, "built": f"20{n:02}-01-31", "agent": n}
        for n in (10, 9)
    ]
    files = {
        "a.csv": as_csv(list(listings[0]), listings),
        "b.csv": as_csv(
            ["", "agent", *DEFAULT_LISTING],
            [DEFAULT_LISTING | {"": 1, "agent": "007b"}],
        ),
    }
    run_command(
        spark, "rentals", write_files(tmp_path / "in", files), tmp_path, "--infer-types"
    )
    columns = ["`floor no.`", "built", "agent"]
    assert rows(spark.table("rental_data"), *columns, by=columns) == [
        (None, None, "007b"),
        (9, dt.date(2009, 1, 31), "9"),
        (10, dt.date(2010, 1, 31), "10"),
    ]


def test_extra_fields_are_saved_and_queryable_in_sql(spark, tmp_path):
    files = {
        "file_id=1/a.csv": "id\n1\n",
        "file_id=2/b.csv": 'Branch_Code,ID, Ref no.\n007,2," a, ""b"" "\nNA,3\n1,4,2,too many\n',
        "file_id=3/c.csv": "id,branch_code\n5,true\n",
    }
    input_dir = write_files(tmp_path / "in", files)
    output_dir = str(tmp_path / "out")
    saved_df = save_with_extra_fields(spark, input_dir, "id int", "records", output_dir)
    assert saved_df.dtypes[3:] == [("id", "int"), ("extra_fields", "variant")]
    query = """
        SELECT id, extra_fields:branch_code::string, extra_field(extra_fields, ?),
            extra_field(extra_fields, 'never sent')
        FROM records
    """
    assert rows(
        query_saved_tables(spark, output_dir, query, [" REF no."]), by=["id"]
    ) == [
        (1, None, None, None),
        (2, "007", ' a, "b" ', None),
        (3, None, None, None),
        (5, "true", None, None),
    ]
    exploded_df = explode_extra_fields(saved_df).filter("file_id = 1 OR record_no = 2")
    assert rows(
        exploded_df, "file_id", "field_name", "field_value", by=["field_name"]
    ) == [
        (1, None, None),
        (2, " ref no.", None),
        (2, "branch_code", None),
    ]
    assert sorted(rows(summarize_extra_field_usage(saved_df))) == [
        (" ref no.", 1, 2, 1, 2, 2),
        ("branch_code", 2, 3, 2, 2, 3),
    ]


def test_table_schema_is_independent_of_extra_fields(spark, tmp_path):
    schemas = []
    for i, content in enumerate(["id\n1", "id,extra_fields,record_no\n1,a,b"]):
        input_dir = write_files(tmp_path / f"in{i}", {"a.csv": content})
        run_command(
            spark, "load", input_dir, tmp_path, "--name", "kept", "--columns", "id int"
        )
        schemas.append(SavedTables(spark, str(tmp_path)).read("kept").schema)
    assert schemas[0] == schemas[1]
