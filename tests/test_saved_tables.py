import itertools

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from parcelworks.plans.jobs import query_saved_tables
from parcelworks.sources import filesystem, publishing
from parcelworks.sources.outputs import read_csv, replace_csv, replace_table
from parcelworks.sources.saved_tables import SavedTables
from tests.helpers import (
    read_files_recursively,
    read_csv_parts,
    rows,
    run_command,
    table,
    write_files,
)

HOME_ROWS = [(1, "Dubai"), (2, "Ajman"), (2, "Ajman"), (3, None), (4, "dubai")]


@pytest.fixture
def tables(spark, tmp_path):
    saved_tables = SavedTables(spark, str(tmp_path))
    saved_tables.replace("homes", table(spark, "id int, city string", HOME_ROWS))
    return saved_tables


def reopen_in_new_session(tables):
    return SavedTables(tables.spark.newSession(), tables.folder)


def ids(tables, name="homes"):
    return rows(reopen_in_new_session(tables).read(name), "id", by=["id"])


def make_df_failing_in_last_task(spark):
    """Return a DataFrame that raises an error only when its last partition is evaluated."""
    id_or_error = F.when(F.col("id") == 99, F.raise_error("made-up failure")).otherwise(
        F.col("id")
    )
    return spark.range(100, numPartitions=8).select(id_or_error.alias("id"))


def test_delete_keeps_rows_where_predicate_is_null(tables):
    assert (
        tables.delete("homes", "city NOT IN (?)", ["Dubai"], save_as="elsewhere") == 3
    )
    assert (ids(tables), ids(tables, "elsewhere")) == ([1, 3], [2, 2, 4])
    assert rows(tables.spark.table("homes"), by=["id"]) == [(1, "Dubai"), (3, None)]


def test_delete_binds_parameters_and_supports_subqueries(spark, tables):
    # The sample SQL injection payload must be treated as a literal.
    assert tables.delete("homes", "city = ? -- exactly", ["x' OR 1=1 --"]) == 0
    tables.replace("sold", table(spark, "id int", [(2,), (None,)]))
    assert tables.delete("homes", "id NOT IN (SELECT id FROM sold)") == 0
    assert tables.delete("homes", "id IN (SELECT id FROM sold)") == 2
    assert ids(tables) == [1, 3, 4]


def test_deleting_all_rows_leaves_empty_table(tables):
    assert [tables.delete("homes", "true") for _ in range(2)] == [len(HOME_ROWS), 0]
    assert reopen_in_new_session(tables).names() == ["homes"]
    assert (
        reopen_in_new_session(tables).read("homes").columns == ["id", "city"]
        and ids(tables) == []
    )


def test_invalid_delete_raises_and_leaves_table_unchanged(tables):
    with pytest.raises(FileNotFoundError):
        tables.delete("absent", "true")
    with pytest.raises(ValueError, match="that they leave"):
        tables.delete("homes", "true", save_as="homes")
    with pytest.raises(AnalysisException):
        tables.delete("homes", "town = 'Ajman'")
    assert ids(tables) == [1, 2, 2, 3, 4]


def test_table_and_csv_replace_can_read_from_target(spark, tables, tmp_path):
    replaced_df = replace_table(
        spark.table("homes").filter("id > 1"), "homes", tables.folder
    )
    assert rows(replaced_df, "id", by=["id"]) == [2, 2, 3, 4]
    tables.replace_with("homes", "SELECT DISTINCT id * ? AS id FROM homes", [10])
    assert ids(tables) == [20, 30, 40] and spark.table("homes").columns == ["id"]

    path = replace_csv(spark.range(5), tables.folder, "numbers")
    replace_csv(
        read_csv(spark, path, "id int").filter("id > 3"), tables.folder, "numbers"
    )
    assert read_csv_parts(path) == (["id"], [["4"]])
    assert not read_files_recursively(
        tmp_path / "_previous"
    ) and not read_files_recursively(tmp_path / "_staging")


def test_failed_write_is_logged_and_leaves_existing_files_unchanged(
    spark, tables, tmp_path, caplog
):
    replace_csv(spark.range(2), tables.folder, "numbers")
    files_before = read_files_recursively(tmp_path)
    with pytest.raises(Exception, match="made-up failure"):
        tables.replace("homes", make_df_failing_in_last_task(spark))
    with pytest.raises(Exception, match="made-up failure"):
        replace_csv(make_df_failing_in_last_task(spark), tables.folder, "numbers")
    non_staging_files = {
        k: v for k, v in read_files_recursively(tmp_path).items() if "_staging" not in k
    }
    assert (
        non_staging_files == files_before and caplog.text.count("was not replaced") == 2
    )
    assert spark.table("homes").count() == len(HOME_ROWS) and tables.names() == [
        "homes"
    ]


@pytest.mark.parametrize(
    "renames_done, expected", [(0, [1, 2, 2, 3, 4]), (1, [7]), (2, [7])]
)
def test_crash_during_swap_leaves_one_complete_version(
    spark, tables, monkeypatch, renames_done, expected
):
    original_rename = filesystem.rename
    call_counter = itertools.count()

    def rename_or_fail(*args):
        if next(call_counter) == renames_done:
            raise OSError("made-up failure for the test")
        original_rename(*args)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="made-up"):
        patch.setattr(filesystem, "rename", rename_or_fail)
        tables.replace("homes", spark.range(7, 8))
    assert (
        reopen_in_new_session(tables).names() == ["homes"] and ids(tables) == expected
    )
    tables.replace_with("homes", "SELECT -id AS id FROM homes")
    assert ids(tables) == sorted(-i for i in expected)


def test_drop_deletes_table_data_and_preserves_other_outputs(spark, tables, tmp_path):
    write_files(tmp_path, {"notes.txt": "mine"})
    replace_csv(spark.range(2), tables.folder, "numbers")
    tables.replace("others", spark.range(3))
    other_files = {
        path: data
        for path, data in read_files_recursively(tmp_path).items()
        if "homes" not in path
    }
    assert [tables.drop(name) for name in ("homes", "homes", "never", "numbers")] == [
        None
    ] * 4
    assert read_files_recursively(tmp_path) == other_files and reopen_in_new_session(
        tables
    ).names() == ["others"]
    for run_query in (
        spark.sql,
        lambda query: query_saved_tables(spark, tables.folder, query),
    ):
        with pytest.raises(AnalysisException, match="TABLE_OR_VIEW_NOT_FOUND"):
            run_query("SELECT * FROM homes")


def test_drop_unregisters_table_but_retains_files_from_previous_run(
    spark, tables, monkeypatch
):
    monkeypatch.setattr(publishing, "_own_outputs", {})
    retained_path = tables.drop("homes")
    assert reopen_in_new_session(
        tables
    ).names() == [] and not spark.catalog.tableExists("homes")
    assert spark.read.parquet(retained_path).count() == len(HOME_ROWS)


def test_drop_retains_data_after_external_append(spark, tables):
    external_df = table(spark, "id int, city string", [(9, "Theirs")])
    external_df.write.mode("append").parquet(f"{tables.folder}/homes")
    assert spark.read.parquet(tables.drop("homes")).count() == len(HOME_ROWS) + 1


def test_drop_preserves_same_named_table_in_another_folder(spark, tables, tmp_path):
    SavedTables(spark, str(tmp_path / "other")).replace("homes", spark.range(2))
    tables.drop("homes")
    assert spark.table("homes").count() == 2


def test_cli_delete_replace_and_drop_commands(spark, tables):
    delete_args = "--where", "city <> ?", "--values", '["Dubai"]', "--save-as", "gone"
    run_command(spark, "delete", tables.folder, "homes", *delete_args)
    statement = "SELECT id FROM homes UNION SELECT max(id) FROM gone"
    run_command(spark, "replace", tables.folder, "homes", "--statement", statement)
    run_command(spark, "drop", tables.folder, "gone")
    assert reopen_in_new_session(tables).names() == ["homes"] and ids(tables) == [
        1,
        3,
        4,
    ]
