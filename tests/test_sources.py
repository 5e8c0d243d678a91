import csv
import datetime as dt
import gzip
import io
import os
import random
import re
from math import inf
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from parcelworks.fx import exchange_rates
from parcelworks.sources import deliveries, filesystem
from parcelworks.sources.archive import restore_files
from parcelworks.sources.batch_tables import BatchLog, KeyedTable
from parcelworks.sources.deliveries import (
    DELIVERY_ORDER,
    assemble_records,
    extract_delivery_name,
    parse_deliveries,
    read_deliveries,
    read_files,
)
from parcelworks.sources.outputs import (
    read_csv,
    replace_table,
    unregister_table,
    write_csv,
)
from parcelworks.sources.rent_index import read_rent_index
from parcelworks.workspace import (
    SHARED_FOLDER_SETTING,
    new_scratch_path,
    resolve_shared_folder,
)
from tests.helpers import (
    physical_plan,
    read_csv_parts,
    rows,
    settings,
    table,
    task_counts,
    write_files,
)

EDGE_CASE_STRINGS = [
    " padded ",
    'a "b", c',
    '"',
    "line\nbreak",
    "crlf\r\nkept",
    "back\\",
    "Nan",
    "حي😀",
]

parametrize_split_threshold = pytest.mark.parametrize(
    "large_from", [10**9, 30], ids=["whole", "split"]
)


def test_csv_round_trip_preserves_strings_and_numbers(spark, tmp_path):
    numbers = [inf, -inf, 0.1 + 0.2, 1.23456789e17, None, 5e-324, 0.0, 1.0]
    data = [(text, i, x) for i, (text, x) in enumerate(zip(EDGE_CASE_STRINGS, numbers))]
    path = str(tmp_path / "out")
    write_csv(
        table(spark, "note string, label bigint, x double", data), path, label="label"
    )
    header, records = read_csv_parts(path)
    assert header == ["", "note", "x"]
    assert [note for _, note, _ in sorted(records)] == EDGE_CASE_STRINGS
    reloaded_df = read_csv(spark, path, "X double, _c0 bigint, absent int")
    assert rows(reloaded_df, "note", "_c0", "x", by=["_c0"]) == data


@parametrize_split_threshold
def test_each_delivery_is_parsed_with_its_own_header(spark, tmp_path, large_from):
    # Synthetic files with deliberately malformed records.
    files = {
        "a.csv": '\ufeff"ID",Note,branch\r\n1,"NA",x\r\n\r\n2,b,x,\r\n3\r\n \r\n"1,5", c ,x',
        "b b+.csv": '\nnote,id\n5" pipe,7\n',
        "empty.csv": "",
        "header.csv": "id,note\n",
    }
    schema = "id bigint, note string, size double"
    folder = write_files(tmp_path, files)
    records_df, malformed_df, _ = read_deliveries(
        spark, folder, schema, large_file_bytes=large_from
    )
    assert rows(
        records_df,
        extract_delivery_name(),
        "record_no",
        "id",
        "note",
        "size",
        by=DELIVERY_ORDER,
    ) == [
        ("a.csv", 1, 1, None, None),
        ("a.csv", 3, 3, None, None),
        ("a.csv", 4, None, None, None),
        ("a.csv", 5, None, " c ", None),
        ("b b+.csv", 1, 7, '5" pipe', None),
    ]
    assert rows(malformed_df, "record_no", "malformed_record") == [(2, "2,b,x,")]


@parametrize_split_threshold
def test_read_deliveries_parses_python_csv_writer_output(spark, tmp_path, large_from):
    rng = random.Random(7)
    tokens = ["a", ",", '"', "\n", "\r\n", " ", "é"]
    data = [
        ["".join(rng.choices(tokens, k=rng.randrange(6))) for _ in "abc"]
        for _ in range(400)
    ]
    data.insert(200, ['long "text",\n\n' * 2_000, "x" * 20_000, ""])
    buffer = io.StringIO()
    csv.writer(buffer).writerows([["a", "b", "c"], *data])
    folder = write_files(tmp_path, {"random.csv": buffer.getvalue()})
    schema = "a string, b string, c string"
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "900"}):
        records_df = read_deliveries(
            spark, folder, schema, large_file_bytes=large_from
        ).records
    expected = [tuple(field or None for field in record) for record in data]
    assert rows(records_df, "a", "b", "c", by=["record_no"]) == expected
    assert rows(records_df, "record_no", by=["record_no"]) == list(
        range(1, len(data) + 1)
    )


def test_stray_quotes_parse_identically_in_whole_and_split_files(spark, tmp_path):
    # Synthetic data with deliberately malformed quoting.
    rng = random.Random(8)
    fields = ['5" pipe', '"a\nb"', '"x"y"', "plain", '"1,""2""\n"', 'say ""']
    lines = (",".join(rng.choices(fields, k=2)) for _ in range(200))
    folder = write_files(tmp_path, {"stray.csv": "a,b\n" + "\n".join(lines)})
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "150"}):
        whole_df, split_df = (
            read_deliveries(
                spark, folder, "a string, b string", large_file_bytes=threshold
            )[0]
            for threshold in (10**9, 0)
        )
    assert whole_df.count() == 200 and rows(split_df, by=["record_no"]) == rows(
        whole_df, by=["record_no"]
    )


@pytest.mark.parametrize("large_from", [10**9, 0], ids=["whole", "split"])
def test_records_with_unclosed_quotes_are_quarantined_line_by_line(
    spark, tmp_path, large_from
):
    # Synthetic files with deliberately malformed quoting.
    lines_in_quote = [f"{i},lost" for i in range(2, 30)]
    files = {
        "cut.csv": 'a,b\r\n1,x\r\n2,"open\r\n\r\n3,z\r\n',
        "good.csv": 'a,b\n1,"two\nlines"',
        "header.csv": '\ufeff"a,b\n1,x',
        "last.csv": 'a,b\n1,"open',
        "stray.csv": "\n".join(
            ["a,b", '1,"stray', *lines_in_quote, '30,5" pipe', "31,found"]
        ),
        "wide.csv": "\n".join(["a,b", '1,"stray', *lines_in_quote, '30",5']),
    }
    limits = {"large_file_bytes": large_from, "runaway_bytes": 100}
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "40"}):
        result = read_deliveries(
            spark, write_files(tmp_path, files), "a int, b string", **limits
        )
    assert rows(
        result.records,
        extract_delivery_name(),
        "record_no",
        "a",
        "b",
        by=DELIVERY_ORDER,
    ) == [
        ("cut.csv", 1, 1, "x"),
        ("good.csv", 1, 1, "two\nlines"),
        ("stray.csv", 2, 31, "found"),
    ]
    assert sorted(
        rows(result.malformed, extract_delivery_name(), "record_no", "malformed_record")
    ) == [
        ("cut.csv", 2, '2,"open'),
        ("cut.csv", 2, "3,z"),
        ("header.csv", 0, '"a,b'),
        ("header.csv", 0, "1,x"),
        ("last.csv", 1, '1,"open'),
        *(
            ("stray.csv", 1, line)
            for line in sorted(['1,"stray', *lines_in_quote, '30,5" pipe'])
        ),
        *(
            ("wide.csv", 1, line)
            for line in sorted(['1,"stray', *lines_in_quote, '30",5'])
        ),
    ]


@pytest.mark.parametrize("large_from", [10**9, 0], ids=["whole", "split"])
def test_large_valid_records_are_not_quarantined(spark, tmp_path, large_from):
    data = [
        ("1", 'a "long",\r\n\n' * 50),
        ("2", "x" * 500),
        ("short\n" * 50,),
        ("4", "end"),
    ]
    buffer = io.StringIO()
    csv.writer(buffer).writerows([["a", "b"], *data])
    folder = write_files(tmp_path, {"long.csv": buffer.getvalue()})
    limits = {"large_file_bytes": large_from, "runaway_bytes": 100}
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "200"}):
        records_df, malformed_df, _ = read_deliveries(
            spark, folder, "a string, b string", **limits
        )
    assert rows(records_df, "a", "b", by=["record_no"]) == [
        (*row, None)[:2] for row in data
    ]
    assert malformed_df.isEmpty()


@parametrize_split_threshold
def test_unmaterialized_records_are_parsed_in_one_pass(spark, tmp_path, large_from):
    # Synthetic file with deliberately malformed records.
    text = '\na,b,"long\nname"\n1,"two\nlines"\n\n,\n3,x\n3,x\n4,x,y,surplus\n5,"open'
    folder = write_files(tmp_path, {"a.csv": text, "empty.csv": ""})
    stored_result, direct_result = (
        read_deliveries(
            spark, folder, "a int, b string", large_file_bytes=large_from, store=store
        )
        for store in (True, False)
    )
    plan = physical_plan(direct_result.records)
    assert plan.count("FileScan binaryFile") == 1
    assert plan.count("Scan ExistingRDD") == (len(text) > large_from)
    expected = [(1, 1, "two\nlines"), (2, None, None), (3, 3, "x"), (4, 3, "x")]
    for result in (stored_result, direct_result):
        assert rows(result.records, "record_no", "a", "b", by=["record_no"]) == expected
    assert rows(stored_result.malformed, "record_no", by=["record_no"]) == [5, 6]


def test_large_file_header_is_read_without_full_scan(spark, tmp_path):
    lines_df = spark.read.text(
        write_files(tmp_path, {"a.csv": "a,b\r\n1,x\r\n"}), lineSep="\n"
    )
    _, headers_df = assemble_records(lines_df, runaway_bytes=100)
    assert not re.search("ExistingRDD|FileScan text", physical_plan(headers_df))
    assert rows(headers_df, "record") == ["a,b"]


def test_each_task_gets_at_most_one_split_of_large_file(spark, tmp_path):
    folder = write_files(tmp_path, {"a.csv": "a\n" + "123456789\n" * 100})
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "100"}):
        lines_df = deliveries._with_running_record_counts(
            spark.read.text(folder, lineSep="\n")
        )
        partition_sizes = rows(
            lines_df.groupBy(F.spark_partition_id()).count(), "count"
        )
    assert sum(partition_sizes) == 101 and max(partition_sizes) <= 11


def test_lookup_prunes_partitions_by_key_range(spark, tmp_path):
    options = {
        "key": ["k", "n"],
        "version": ["n"],
        "compact_every": 3,
        "range_width": 100,
    }
    keyed_table = KeyedTable(spark, str(tmp_path), "k bigint, n bigint", **options)
    n = F.col("id")
    skewed_df = spark.range(900).select(
        F.when(n % 3 == 0, 450).otherwise(n).alias("k"), n.alias("n")
    )
    keyed_table.upsert(0, skewed_df)
    for batch_id in range(1, 7):
        keyed_table.upsert(
            batch_id, table(spark, "k bigint, n bigint", [(1, -batch_id)])
        )
        assert (
            keyed_table.lookup(table(spark, "k bigint", [(1,), (-5,)])).count()
            == batch_id + 1
        )

    def corrupt_partitions(key_range_glob):
        # Deliberately corrupt the files so that any lookup that opens them fails.
        parts = list(
            tmp_path.glob(f"snapshots/batch-6/key_range={key_range_glob}/*.parquet")
        )
        assert parts and all(part.write_text("made-up damage") for part in parts)

    corrupt_partitions("[!4]")
    matched_df = keyed_table.lookup(table(spark, "k bigint", [(450,)]))
    assert matched_df.count() == 300
    assert re.search(
        r"PartitionFilters: \[.*key_range#\w+ = 4", physical_plan(matched_df)
    )
    corrupt_partitions("4")
    assert keyed_table.lookup(table(spark, "k bigint", [(-5,), (5000,)])).count() == 0


def test_very_long_fields_are_not_truncated(spark, tmp_path):
    record = ['long "text",\n' * 20_000, "x" * 100_000]
    buffer = io.StringIO()
    csv.writer(buffer).writerows([["a", "b"], record])
    folder = write_files(tmp_path, {"long.csv": buffer.getvalue()})
    assert rows(read_deliveries(spark, folder, "a string, b string")[0], "a", "b") == [
        (*record,)
    ]


def test_small_deliveries_are_coalesced_into_few_part_files(spark, tmp_path):
    folder = write_files(
        tmp_path, {f"{number}.csv": f"a\n{number}" for number in range(400)}
    )
    records_df = read_deliveries(spark, folder, "a int").records
    assert rows(records_df, "a", by=["a"]) == list(range(400))
    assert len(records_df.inputFiles()) <= spark.sparkContext.defaultParallelism


def test_larger_deliveries_are_balanced_across_tasks(spark, tmp_path):
    record = "x" * 400 + ",,\n"
    files = {
        f"{n}.csv": "a,b,c\n" + record * (100 if n < 16 else 1) for n in range(100)
    }
    records_df = read_deliveries(
        spark, write_files(tmp_path, files), "a string"
    ).records
    rows_per_file = rows(records_df.groupBy(F.input_file_name()).count(), "count")
    assert sum(rows_per_file) == 1684 and max(rows_per_file) < 1684 / 2


def test_uncompressed_files_use_only_binary_file_reader(spark, tmp_path):
    files_df = read_files(
        spark, write_files(tmp_path, {"a.CSV": "a\n1", "b.txt": "a\n2"})
    )
    assert rows(files_df, "content", by=["file_path"]) == ["a\n1", "a\n2"]
    assert re.findall(r"FileScan (\w+)", physical_plan(files_df)) == ["binaryFile"]


def test_files_are_read_once_regardless_of_compression_or_extension(spark, tmp_path):
    # Synthetic data with a deliberately invalid UTF-8 byte.
    content = "\ufeffa,b\r\n1,حي\r\n".encode() + b"2,\xff\n"
    files = dict.fromkeys(["a.csv", "b.dat", "c"], content) | {
        "d.csv.gz": gzip.compress(content)
    }
    for name, file_bytes in files.items():
        (tmp_path / name).write_bytes(file_bytes)
    columns = extract_delivery_name(), F.col("content").cast("binary")
    actual = rows(read_files(spark, str(tmp_path)), *columns, by=["file_path"])
    assert actual == [(name, content) for name in files]
    records_df = read_deliveries(spark, str(tmp_path), "a int").records
    actual = rows(records_df, extract_delivery_name(), "a", by=DELIVERY_ORDER)
    assert actual == [(name, a) for name in files for a in (1, 2)]
    assert read_files(spark).isEmpty()


def test_delivery_is_split_into_records_only_once(spark, tmp_path):
    folder = write_files(tmp_path, {"a.csv": "a\n1", "blank.csv": "\n\r\n"})
    parsed_df = parse_deliveries(read_files(spark, folder), "a int")
    assert rows(parsed_df, "record_no", "a", by=["record_no"]) == [(0, None), (1, 1)]
    split_exprs = re.findall(
        r"regexp_extract_all\((?:cast\()?(?:content|value)#", physical_plan(parsed_df)
    )
    assert len(split_exprs) == 1


def test_stored_records_use_multiple_row_groups_for_parallel_reads(spark, tmp_path):
    rng = random.Random(9)
    text = "\n".join(["a", *(rng.randbytes(100).hex() for _ in range(50_000))])
    records_df = read_deliveries(
        spark, write_files(tmp_path, {"a.csv": text}), "a string"
    ).records
    footers = [pq.read_metadata(path) for path in records_df.inputFiles()]
    assert sum(footer.num_rows for footer in footers) == len(text.splitlines())
    assert max(footer.num_row_groups for footer in footers) >= 3


def test_restored_files_keep_their_ids_and_names(spark):
    names = ["plain.csv", "a b+c%20.csv", "../up/é=1.csv", "", "_hidden"]
    archive = [(i - 1, name, None) for i, name in enumerate(names)]
    df = table(spark, "file_id bigint, file_name string, content string", archive)
    files_df = read_files(spark, restore_files(df, ["file_id", "file_name"]))
    assert rows(files_df, "file_id", extract_delivery_name(), by=["file_id"]) == [
        row[:2] for row in archive
    ]


def test_direct_restore_matches_spark_writer_without_commit_protocol(
    spark, tmp_path, monkeypatch
):
    names = ["a b+c%20*~.csv", "../up/é=1.csv", "", None, "_hidden"]
    archive = list(
        zip(range(-1, 4), names, ["a\r\nحي😀", "", None, '"open', "\ufeffb\n"])
    )
    df = table(
        spark, "file_id bigint, file_name string, content string", archive + archive[:1]
    )

    def restore_and_read(folder):
        restore_files(df.coalesce(1), ["file_id", "file_name"], str(folder))
        parts = folder.rglob("part-*")
        return sorted(
            (part.parent.relative_to(folder), part.read_bytes()) for part in parts
        )

    direct_files = restore_and_read(tmp_path / "on a mount")
    assert len(direct_files) == 5 and not list(tmp_path.rglob("[_.]*"))
    monkeypatch.setattr(filesystem, "mounted_path", lambda *_: None)
    assert direct_files == restore_and_read(tmp_path / "in a store")


def test_list_hidden_paths_scans_many_folders_in_parallel(spark, tmp_path, monkeypatch):
    hidden_paths = ["_top.csv", "7/deep/.a b.csv", "8/_drafts"]
    ignored_paths = ["8/_drafts/_inner.csv", "9/_SUCCESS", "9/.a.csv.crc"]
    file_paths = [
        *hidden_paths[:2],
        *ignored_paths,
        *(f"{number}/a.csv" for number in range(50)),
    ]
    folder = write_files(tmp_path, dict.fromkeys(file_paths, ""))
    with task_counts(spark) as num_tasks:
        actual = filesystem.list_hidden_paths(spark, folder)
    assert num_tasks == [spark.sparkContext.defaultParallelism]
    assert actual == sorted(f"file:{folder}/{path}" for path in hidden_paths)
    assert filesystem.list_hidden_paths(spark, f"{folder}/[78]") == actual[:2]
    assert filesystem.list_hidden_paths(spark, f"{folder}/absent") == []
    monkeypatch.setattr(filesystem, "mounted_path", lambda *_: None)
    assert sorted(filesystem.list_hidden_paths(spark, folder)) == actual


def test_failed_downloads_are_reported_and_skipped(spark, tmp_path):
    # Synthetic downloads, including a truncated file and an error response.
    files = {
        "series_id=A/1.csv": "DATE,A\r\n2009-12-01,9\r\n2010-01-01,1.5\r\n2010-02-01,.\r\n2010-0",
        "series_id=B/1.csv": "Error 429: too many requests, try again later\n",
        "series_id=OTHER/1.csv": "DATE,OTHER\n2010-01-01,2\n",
    }
    downloads_df = exchange_rates.read_downloads(
        spark, write_files(tmp_path, files), ["A", "B", "C"]
    )
    unusable_df = exchange_rates.unusable_downloads(downloads_df)
    assert rows(unusable_df, "series_id", "reason") == [("B", "wrong_header")]
    rates_df = exchange_rates.parse_downloaded_rates(
        downloads_df, dt.date(2010, 1, 1), dt.date(2010, 2, 15)
    )
    availability_df = exchange_rates.with_availability(rates_df, ["A", "B", "C"])
    assert rows(
        availability_df, "series_id", "status", "value", by=["series_id", "obs_date"]
    ) == [
        ("A", "ok", 1.5),
        ("A", "ok", None),
        ("B", "unavailable", None),
        ("C", "unavailable", None),
    ]


def test_rent_index_uses_year_column_for_century_and_keeps_last_restatement(
    spark, tmp_path
):
    header = "date,Year,Month,Average_Monthly_Rent_AED,Average_Annual_Rent_AED\r\n"
    villas = "1/1/95,1995,January,10,120\r\n1/15/95,1995,May,11,\r\ntbc,1995,,1,12"
    apartments = "2/1/10,2010,February,5,60\r\n3/1/10,10,March,5,60"
    files = {"villas.csv": header + villas, "apartments.csv": header + apartments}
    index_df, rejected_df = read_rent_index(spark, write_files(tmp_path, files))
    assert rows(index_df, by=["segment"]) == [
        ("apartments", dt.date(2010, 2, 1), 5, 60, True),
        ("villas", dt.date(1995, 1, 1), 11, None, False),
    ]
    assert rows(rejected_df, "reason", by=["file_name"]) == ["bad_year", "bad_date"]


def test_table_supports_replace_parameterized_query_and_unregister(spark, tmp_path):
    # The sample SQL injection payload must be treated as a literal.
    payload = "x' OR 1=1 --"
    spark.range(3).createOrReplaceTempView("notes")
    replace_table(table(spark, "old int", [(1,)]), "notes", str(tmp_path))
    replace_table(
        table(spark, "note string", [("a",), (payload,)]), "notes", str(tmp_path)
    )
    assert rows(spark.sql("SELECT * FROM notes WHERE note = ?", args=[payload])) == [
        (payload,)
    ]
    unregister_table(spark, "notes")
    unregister_table(spark, "notes")
    assert not spark.catalog.tableExists("notes")


def test_replace_table_does_not_overwrite_unrelated_files(spark, tmp_path):
    folder = write_files(tmp_path, {"numbers/mine.txt": "mine"})
    with pytest.raises(FileExistsError, match="mine.txt"):
        replace_table(spark.range(3), "numbers", folder)
    with pytest.raises(ValueError, match="plain"):
        replace_table(spark.range(3), "", folder)
    assert (tmp_path / "numbers/mine.txt").exists()


def test_replace_table_accepts_relative_path(spark, tmp_path):
    assert (
        replace_table(spark.range(3), "nearby", os.path.relpath(tmp_path)).count() == 3
    )


def test_batch_log_ignores_uncommitted_and_replayed_batches(spark, tmp_path):
    batch_log = BatchLog(spark, str(tmp_path), "id bigint")
    no_marker_options = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": False}
    spark.range(90, 99).write.options(**no_marker_options).parquet(
        str(tmp_path / "batch-0")
    )
    assert rows(batch_log.read()) == []
    batch_log.append(0, spark.range(2))
    batch_log.append(0, spark.range(50))
    batch_log.append(10, spark.range(2, 3))
    assert rows(batch_log.read(), "id", by=["id"]) == [0, 1, 2]


def test_keyed_table_keeps_highest_version_after_compaction(spark, tmp_path):
    schema = "k string, version int, v string"
    keyed_table = KeyedTable(
        spark, str(tmp_path), schema, key=["k"], version=["version"], compact_every=2
    )
    batches = [("a", 5, "first"), (None, 1, "no key"), ("a", 2, "late"), ("a", 6, None)]
    for batch_id, row in zip([0, 2, 4, 6], batches):
        keyed_table.upsert(batch_id, table(spark, schema, [row, row]))
    keyed_table.upsert(2, table(spark, schema, [("a", 9, "replayed")]))
    assert rows(keyed_table.read(), by=["k"]) == [batches[1], batches[3]]
    assert rows(keyed_table.read(upto=4), by=["k"]) == [batches[1], batches[0]]
    assert (tmp_path / "snapshots" / "batch-4").exists()
    with pytest.raises(ValueError, match="already merged"):
        keyed_table.upsert(3, table(spark, schema, []))


def test_scratch_path_uses_configured_shared_folder(spark, tmp_path):
    with settings(spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}):
        with settings(spark, {SHARED_FOLDER_SETTING: str(tmp_path)}):
            assert new_scratch_path(spark, "work").startswith(f"{tmp_path}/work-")


def test_missing_shared_folder_raises_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        resolve_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
