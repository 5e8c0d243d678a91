"""Read delivered CSV files, each with its own header.

Spark's CSV reader applies one header to a whole directory, and it can neither number records nor
distinguish an extra empty field from a missing one. Deliveries are therefore read as text and split
into records and fields by JVM expressions. A small file is read as one row, which needs no shuffle;
a large one is split across tasks by ``assemble_records``. Both paths produce the same rows.

A well-formed record is read in full regardless of length, but an unbalanced quote can consume the
lines after it. A record is therefore a *runaway* if its quote is never closed, or if it has invalid
quoting or too many fields and spans lines totaling more than ``runaway_bytes``. Its lines are
quarantined individually as malformed, without being concatenated, and the remaining records and
files are read normally.

Files are discovered recursively. A ``file_id=<n>`` directory in a file's path gives its arrival
order, and a ``file_name=<URL-encoded name>`` directory gives its original name.
"""

import json
from collections.abc import Callable, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from parcelworks.functions import missing_to_null, quoted
from parcelworks.sources import filesystem
from parcelworks.sources.outputs import read_csv, set_aside, cast_field
from parcelworks.workspace import (
    run_concurrently,
    get_file_listing_settings,
    materialize,
    stored,
    unless_set,
)

UNCLOSED_QUOTE_PATTERN = r'\A(?:(?:"(?:[^"]++|"")*+"|(?!"))[^,]*+,)*+"(?:[^"]++|"")*+\z'

# Lineage columns that identify a record's source and define the processing order.
DELIVERY_ORDER = ("file_id", "file_path", "record_no")
LARGE_FILE_BYTES = 16 * 2**20
RUNAWAY_RECORD_BYTES = 64 * 2**20
UNKNOWN_FIELDS = "unknown_fields"
# The placeholder Spark writes for a null or empty partition value.
HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# Opening a delivery costs about as much as parsing a few kilobytes. Spark's 4 MB default creates
# a task for every few small files and packs all the larger ones into a single task.
SMALL_FILE_SETTINGS = {"spark.sql.files.openCostInBytes": "4k"}
# Stored records can be split across read tasks only at row group boundaries.
_ROW_GROUP_BYTES = 4 * 2**20
# A file with any other extension may be compressed.
_UNCOMPRESSED_NAME_PATTERN = r"(?i)\.(?:csv|txt)\z"

_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+(?:"|\z))?+(?:[^,\r\n]++|\r(?!\n))*+'
_RECORD_PATTERN = rf"(?!\A\ufeff|\r?\n|\z){_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+"
_VALID_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|(?!")[^,]*+)'
_VALID_RECORD_PATTERN = rf"\A{_VALID_FIELD_PATTERN}(?:,{_VALID_FIELD_PATTERN})*+\z"


# Record boundary detection for CSV files that are too large for one task.
#
# Spark cannot split a CSV file with multiline fields, because a task that starts mid-file does not
# know whether it is inside quotes. Each split therefore computes its records for both start states,
# and a summary with one row per split then resolves the actual state. Throughout, two-element
# arrays are indexed by start state (``case``): 0 for outside quotes and 1 for inside.


def bare_line(line: Column) -> Column:
    """Strip a leading byte-order mark and a trailing carriage return from a line."""
    return F.regexp_replace(line, r"\A\ufeff|\r\z", "")


def _for_both_quote_states(build_expr: Callable[[int], Column]) -> Column:
    return F.array(build_expr(0), build_expr(1))


def _propagate_quote_state(chunks_df: DataFrame, window: WindowSpec) -> DataFrame:
    """Derive the cumulative quote state ``before`` and ``after`` each text chunk from ``ends``."""
    end_states = F.col("ends")
    flip_count = F.col("flips")
    # A chunk either preserves the state, flips it, or resets it regardless of the previous state.
    last_reset = F.last(
        F.when(end_states[0] == end_states[1], end_states[0] + flip_count),
        ignorenulls=True,
    )
    states_after = _for_both_quote_states(
        lambda state: (F.coalesce("reset", F.lit(state)) + flip_count) % 2
    )
    return (
        chunks_df.withColumn(
            "flips", F.count_if(end_states[0] > end_states[1]).over(window)
        )
        .withColumn("reset", last_reset.over(window))
        .withColumn("after", states_after.cast("array<int>"))
        .withColumn(
            "before",
            F.coalesce(F.lag("after").over(window), _for_both_quote_states(F.lit)),
        )
        .drop("ends", "flips", "reset")
    )


def _with_running_record_counts(text_df: DataFrame) -> DataFrame:
    """Add ``begun``, the running count of records started in each line's split."""
    line = F.col("value")
    end_states = _for_both_quote_states(
        lambda state: F.concat(F.lit('"' * state), line)
        .rlike(UNCLOSED_QUOTE_PATTERN)
        .cast("int")
    )
    lines_df = text_df.select(
        F.spark_partition_id().alias("task"),
        F.col("_metadata.file_path").alias("file_uri"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("line_id"),
        line.alias("line"),
        F.when(line.contains('"'), end_states)
        .otherwise(_for_both_quote_states(F.lit))
        .alias("ends"),
        (~line.rlike(r"\A\ufeff?\r?\z")).alias("has_text"),
    )
    # Keep the scan's balanced partitions. Hash partitioning by split would cause skew.
    lines_df = lines_df.repartitionById(max(text_df.rdd.getNumPartitions(), 1), "task")
    split_window = Window.partitionBy("task", "file_uri", "split").orderBy("line_id")
    running_counts = _for_both_quote_states(
        lambda state: F.count_if(
            F.col("has_text") & (F.col("before")[state] == 0)
        ).over(split_window)
    )
    return (
        _propagate_quote_state(lines_df, split_window)
        .withColumn("begun", running_counts)
        .drop("task")
    )


def _resolve_split_start_states(lines_df: DataFrame) -> DataFrame:
    """Resolve each split's start state (``case``), record offset and any record unclosed at EOF."""
    splits_df = lines_df.groupBy("file_uri", "split").agg(
        _for_both_quote_states(
            lambda state: F.max_by(F.col("after")[state], "line_id")
        ).alias("ends"),
        _for_both_quote_states(lambda state: F.max(F.col("begun")[state])).alias(
            "begun"
        ),
    )
    file_window = Window.partitionBy("file_uri").orderBy("split")
    is_truncated = F.lead("split").over(file_window).isNull() & (F.col("after")[0] == 1)
    start_state = F.col("before")[0]
    record_count = F.get("begun", start_state)
    return _propagate_quote_state(splits_df, file_window).select(
        "file_uri",
        "split",
        start_state.alias("case"),
        F.when(is_truncated, F.sum(record_count).over(file_window) - 1).alias(
            "unclosed_record"
        ),
        (F.sum(record_count).over(file_window) - record_count).alias("begun_before"),
    )


def _find_runaway_records(lines_df: DataFrame, runaway_bytes: int) -> DataFrame:
    """Find runaway records without concatenating their lines; ``lines_df`` must include headers."""
    line = bare_line(F.col("line"))
    # Adding the quotes implied by its start and end states lets a line parse as a standalone record.
    open_quote, close_quote = (
        F.repeat(F.lit('"'), F.get(name, "case")) for name in ("before", "after")
    )
    balanced_line = F.concat(open_quote, line, close_quote)
    stats_df = lines_df.groupBy("file_uri", "record_no").agg(
        F.bool_or(F.col("record_no").eqNullSafe(F.col("unclosed_record"))).alias(
            "is_unclosed"
        ),
        (F.sum(F.octet_length(line)) > runaway_bytes).alias("is_long"),
        F.bool_and(balanced_line.rlike(_VALID_RECORD_PATTERN)).alias("is_sound"),
        (1 + F.sum(_count_fields(balanced_line) - 1)).alias("fields"),
    )
    is_header = F.col("record_no") == 0
    is_unclosed = F.col("is_unclosed")
    is_long = F.col("is_long")
    candidates_df = stored(stats_df.filter(is_header | is_unclosed | is_long))
    widths_df = candidates_df.filter(is_header).select(
        "file_uri", F.col("fields").alias("width")
    )
    is_invalid = ~F.col("is_sound") | (F.col("fields") > F.col("width"))
    runaways_df = candidates_df.join(widths_df, "file_uri").filter(
        is_unclosed | (is_long & is_invalid)
    )
    return stored(runaways_df.select("file_uri", "record_no"))


def assemble_records(
    text_df: DataFrame, runaway_bytes: int
) -> tuple[DataFrame, DataFrame]:
    """Assemble an LF-delimited text scan into ``file_uri, record_no, record, is_runaway``.

    Returns all records and, separately, the headers (record 0 of each file). Only multiline records
    are reassembled, and only after their size and validity are checked: a runaway record is
    returned as one row per line instead.
    """
    lines_df = materialize(_with_running_record_counts(text_df))
    resolved_df = lines_df.join(
        stored(_resolve_split_start_states(lines_df)), ["file_uri", "split"]
    )
    resolved_df = resolved_df.withColumn(
        "record_no", F.col("begun_before") + F.get("begun", "case") - 1
    )
    record_key = ["file_uri", "record_no"]
    line = bare_line(F.col("line"))
    is_single_line = (F.get("before", "case") == 0) & (F.get("after", "case") == 0)
    is_header = F.col("record_no") == 0
    has_text = F.col("has_text")
    single_line_df = resolved_df.filter(is_single_line & has_text & ~is_header)
    # Store headers and multiline records so the steps below don't each rescan all lines for them.
    staged_df = stored(
        resolved_df.filter(~is_single_line | (is_header & has_text)), _ROW_GROUP_BYTES
    )

    headers_df = staged_df.filter(is_single_line).select(*record_key, "line")
    multiline_df = staged_df.filter(~is_single_line)
    runaways_df = _find_runaway_records(staged_df, runaway_bytes)
    sorted_lines = F.sort_array(F.collect_list(F.struct("split", "line_id", "line")))[
        "line"
    ]
    intact_lines_df = multiline_df.join(runaways_df, record_key, "left_anti")
    records_df = headers_df.union(
        intact_lines_df.groupBy(record_key).agg(F.array_join(sorted_lines, "\n"))
    )
    runaway_lines_df = multiline_df.join(runaways_df, record_key, "left_semi").filter(
        line != ""
    )
    record_text = F.regexp_replace("line", r"\r\z", "").alias("record")
    output_cols = [*record_key, record_text, F.lit(False).alias("is_runaway")]
    assembled_df = records_df.select(output_cols).union(
        runaway_lines_df.select(*record_key, line, F.lit(True))
    )
    return single_line_df.select(output_cols).union(assembled_df), assembled_df.filter(
        is_header
    )


# Reading and parsing delivered CSV files with per-file headers.


def extract_partition_value(key: str) -> Column:
    """Extract the value of the last ``<key>=<value>`` directory in ``file_path``, or null if absent."""
    path = F.col("file_path")
    return F.when(
        path.contains(f"/{key}="), F.regexp_extract(path, f".*/{key}=([^/]*)/", 1)
    )


def extract_delivery_name() -> Column:
    """Extract a delivery's original file name from ``file_path``."""
    # Spark's writer escapes the partition value a second time and uses a placeholder if it is empty.
    encoded_name = F.replace(
        extract_partition_value("file_name"), F.lit(HIVE_DEFAULT_PARTITION)
    )
    basename = F.substring_index("file_path", "/", -1)
    return F.coalesce(F.try_url_decode(F.try_url_decode(encoded_name)), basename)


def with_file_name(
    files_df: DataFrame, aliases_df: DataFrame | None = None
) -> DataFrame:
    """Add ``file_name`` from ``extract_delivery_name``, mapped through an optional ``alias`` table."""
    if aliases_df is None:
        return files_df.withColumn("file_name", extract_delivery_name())
    joined_df = files_df.withColumn("alias", extract_delivery_name()).join(
        aliases_df, "alias", "left"
    )
    return joined_df.withColumn("file_name", F.coalesce("file_name", "alias")).drop(
        "alias"
    )


def with_file_id(files_df: DataFrame) -> DataFrame:
    """Prepend a ``file_id`` column parsed from ``file_path``, null if absent."""
    return files_df.select(
        extract_partition_value("file_id").try_cast("long").alias("file_id"), "*"
    )


def _with_source_file(df: DataFrame, uri_col: str, *columns: Column | str) -> DataFrame:
    path = F.url_decode(F.replace(uri_col, F.lit("+"), F.lit("%2B")))
    return with_file_id(df.select(path.alias("file_path"), *columns))


def _select_file_contents(files_df: DataFrame, content_col: str) -> DataFrame:
    text = F.col(content_col).cast("string").alias("content")
    return _with_source_file(files_df, "_metadata.file_path", text)


def _scan(
    spark: SparkSession, file_format: str, *paths: str, **options: object
) -> DataFrame:
    reader = spark.read.format(file_format).options(recursiveFileLookup=True, **options)
    with unless_set(spark, get_file_listing_settings(spark)):
        return reader.load(list(paths))


def _has_files(scan_df: DataFrame, condition: Column) -> bool:
    # Filters on file name or size are pushed down to the listing, so this check opens no files.
    return scan_df.filter(condition).rdd.getNumPartitions() > 0


def _read_whole_files(
    binary_df: DataFrame, paths: Sequence[str], file_filter: Column
) -> DataFrame:
    """Return ``file_id, file_path, content`` for the matching files in a binary scan of ``paths``.

    Spark's whole-text reader copies the Hadoop configuration for every file, under a lock shared by
    an executor's tasks, so it is used only for files that may need decompression.
    """
    is_uncompressed = F.col("_metadata.file_name").rlike(_UNCOMPRESSED_NAME_PATTERN)
    files_df = _select_file_contents(
        binary_df.filter(file_filter & is_uncompressed), "content"
    )
    if _has_files(binary_df, file_filter & ~is_uncompressed):
        text_df = _scan(binary_df.sparkSession, "text", *paths, wholetext=True)
        files_df = files_df.union(
            _select_file_contents(
                text_df.filter(file_filter & ~is_uncompressed), "value"
            )
        )
    return files_df


def read_files(spark: SparkSession, *paths: str) -> DataFrame:
    """Recursively read each file under ``paths`` as one row of ``file_id, file_path, content``."""
    return _read_whole_files(_scan(spark, "binaryFile", *paths), paths, F.lit(True))


def split_records(content: Column) -> Column:
    """Split a file's content into non-empty records, starting with the header."""
    return F.regexp_extract_all(content, F.lit(_RECORD_PATTERN), 0)


def split_fields(record: Column) -> Column:
    """Split a record into fields and unquote them."""

    def unquote(field: Column) -> Column:
        unescaped = F.replace(
            F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
        )
        return F.when(field.startswith('"') & field.endswith('"'), unescaped).otherwise(
            field
        )

    raw_fields = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(f"({_FIELD_PATTERN}),")
    )
    plain_fields = F.split(record, ",")
    return F.when(record.contains('"'), F.transform(raw_fields, unquote)).otherwise(
        plain_fields
    )


def _count_fields(record: Column) -> Column:
    return F.regexp_count(F.concat(record, F.lit(",")), F.lit(f"{_FIELD_PATTERN},"))


def _parse_schema(schema_ddl: str) -> StructType:
    return StructType.fromDDL(schema_ddl) if schema_ddl else StructType()


def _with_header_layout(
    files_df: DataFrame, header: Column, schema: StructType
) -> DataFrame:
    """Add each header's column ``names``, column count (``width``) and column indices.

    ``places`` holds the index of each schema column, or -1 if absent. ``other_names`` and
    ``other_places`` hold the names and indices of the columns that are not in the schema.
    """
    expected_names = F.lit([name.lower() for name in schema.names]).cast(
        "array<string>"
    )

    def fill_empty_name(name: Column, index: Column) -> Column:
        default_name = F.when(index == 0, "row_label").otherwise(
            F.concat(F.lit("_c"), index)
        )
        return F.when(name == "", default_name).otherwise(name)

    def find_indices(names: Column) -> Column:
        return F.transform(
            names, lambda name: (F.array_position("names", name) - 1).cast("int")
        )

    names = F.when(header == "", F.array()).otherwise(split_fields(F.lower(header)))
    unknown_names = F.array_except("names", expected_names)
    return files_df.withColumn(
        "names", F.transform(names, fill_empty_name)
    ).withColumns(
        {
            "width": F.size("names"),
            "places": find_indices(expected_names),
            "other_names": unknown_names,
            "other_places": find_indices(unknown_names),
        }
    )


def _parse_records(
    records_df: DataFrame, lineage_cols: list[str], schema: StructType
) -> DataFrame:
    # Using a generator splits the fields only once, however many downstream filters reference them.
    fields = F.explode(
        F.array(F.transform(split_fields(F.col("record")), missing_to_null))
    )
    width = F.col("width")
    is_malformed = F.col("is_runaway") | (F.size("fields") > width)
    all_fields_unknown = (F.size("other_places") == width) & (F.size("fields") == width)
    selected_values = F.transform("other_places", lambda index: F.get("fields", index))
    unknown_values = F.when(all_fields_unknown, F.col("fields")).otherwise(
        selected_values
    )
    return records_df.withColumn("fields", fields).select(
        *lineage_cols,
        "record_no",
        *(
            cast_field(F.get("fields", F.col("places")[i]), field.dataType).alias(
                field.name
            )
            for i, field in enumerate(schema)
        ),
        F.map_from_arrays("other_names", unknown_values).alias(UNKNOWN_FIELDS),
        F.when(is_malformed, F.col("record")).alias("malformed_record"),
        (F.array_max("places") >= 0).alias("has_known_column"),
    )


def _split_lines(record: Column) -> Column:
    return F.array_remove(F.transform(F.split(record, "\n"), bare_line), "")


def _is_runaway(
    record: Column, is_last: Column, width: Column, runaway_bytes: int
) -> Column:
    may_be_long = (F.octet_length(record) > runaway_bytes) & record.contains("\n")
    is_long = may_be_long & (
        F.octet_length(F.array_join(_split_lines(record), "")) > runaway_bytes
    )
    is_invalid = ~record.rlike(_VALID_RECORD_PATTERN) | (_count_fields(record) > width)
    return (is_long & is_invalid) | (is_last & record.rlike(UNCLOSED_QUOTE_PATTERN))


def parse_deliveries(
    files_df: DataFrame, schema_ddl: str, runaway_bytes: int = RUNAWAY_RECORD_BYTES
) -> DataFrame:
    """Parse each file's ``content`` into typed records, preserving the file's other columns.

    ``schema_ddl`` is matched to each header by name, ignoring case and order. Missing columns are
    null, and ``unknown_fields`` maps all other lowercased column names to their raw values. For
    duplicate names, the first occurrence is used. An unnamed first column becomes ``row_label``,
    and any other unnamed column becomes ``_c<index>``.

    ``record_no`` numbers a file's non-empty records, from 0 for the header. ``malformed_record``
    holds the text of a record with more fields than the header, or one line of a runaway record,
    and is null otherwise. Use ``split_by_validity`` to separate these kinds of rows.
    """
    schema = _parse_schema(schema_ddl)
    split_df = files_df.withColumn("records", split_records(F.col("content")))
    header = F.get("records", 0)
    record_count = F.size("records")
    record = F.col("record")
    is_header_runaway = _is_runaway(
        header, record_count == 1, _count_fields(header), runaway_bytes
    )
    is_last = F.col("record_no") == F.col("last_no")
    is_runaway = _is_runaway(record, is_last, F.col("width"), runaway_bytes)
    record_parts = F.when(F.col("is_runaway"), _split_lines(record)).otherwise(
        F.array(record)
    )
    records_df = (
        _with_header_layout(
            split_df, F.when(is_header_runaway, "").otherwise(header), schema
        )
        .withColumn("last_no", record_count - 1)
        # With an inner explode, Spark would split each file twice more to check that it has records.
        .select("*", F.posexplode_outer("records").alias("record_no", "record"))
        .filter(record.isNotNull())
        .withColumns(
            {"is_runaway": is_runaway, "record_no": F.col("record_no").cast("long")}
        )
        .withColumn("record", F.explode(record_parts))
    )
    return _parse_records(records_df, files_df.drop("content").columns, schema)


def _parse_large_deliveries(
    text_df: DataFrame, schema_ddl: str, runaway_bytes: int = RUNAWAY_RECORD_BYTES
) -> DataFrame:
    schema, (records_df, headers_df) = _parse_schema(schema_ddl), assemble_records(
        text_df, runaway_bytes
    )
    is_header = F.col("record_no") == 0
    without_bom = F.regexp_replace("record", r"\A\ufeff", "")
    header = F.when(F.col("is_runaway"), "").otherwise(without_bom).alias("header")
    records_df = records_df.withColumn(
        "record", F.when(is_header, without_bom).otherwise(F.col("record"))
    )
    headers_df = headers_df.select("file_uri", header).distinct()
    layouts_df = _with_header_layout(
        _with_source_file(headers_df, "file_uri", "*"), F.col("header"), schema
    )
    joined_df = records_df.join(stored(layouts_df), "file_uri")
    return _parse_records(joined_df, ["file_id", "file_path"], schema)


def read_large_deliveries(
    spark: SparkSession, paths: Sequence[str], schema_ddl: str
) -> DataFrame:
    """Parse the files at these literal paths like ``parse_deliveries``, splitting each across tasks."""
    patterns = map(filesystem.literal_pattern, paths)
    return _parse_large_deliveries(
        _scan(spark, "text", *patterns, lineSep="\n"), schema_ddl
    )


def scan_deliveries(
    spark: SparkSession,
    path: str,
    schema_ddl: str,
    *,
    keep_unknown: bool = False,
    store: bool = True,
    large_file_bytes: int = LARGE_FILE_BYTES,
    runaway_bytes: int = RUNAWAY_RECORD_BYTES,
) -> DataFrame:
    """Parse a file or directory like ``parse_deliveries``, handling files of any size.

    The result is materialized so that the files are read only once. Single-pass callers can set
    ``store=False``. The ``unknown_fields`` column is included only if ``keep_unknown`` is set.
    """
    is_large = F.col("_metadata.file_size") > large_file_bytes
    files_df = _scan(spark, "binaryFile", path)
    records_df = parse_deliveries(
        _read_whole_files(files_df, [path], ~is_large), schema_ddl, runaway_bytes
    )
    if _has_files(files_df, is_large):
        text_df = _scan(spark, "text", path, lineSep="\n").filter(is_large)
        records_df = records_df.union(
            _parse_large_deliveries(text_df, schema_ddl, runaway_bytes)
        )
    if not keep_unknown:
        records_df = records_df.drop(UNKNOWN_FIELDS)
    if not store:
        return records_df
    with unless_set(spark, SMALL_FILE_SETTINGS):
        return stored(records_df, _ROW_GROUP_BYTES)


class Deliveries(NamedTuple):
    """Well-formed and malformed records, and the ``file_path, reason`` of unread files."""

    records: DataFrame
    malformed: DataFrame
    unread_files: DataFrame


def split_by_validity(parsed_df: DataFrame) -> Deliveries:
    """Split parsed rows by validity. A file with ``no_known_column`` yields nulls and is marked unread."""
    is_header = F.col("record_no") == 0
    is_malformed = F.col("malformed_record").isNotNull()
    unread_df = (
        parsed_df.filter(is_header & ~F.col("has_known_column"))
        .select("file_path")
        .distinct()
    )
    return Deliveries(
        parsed_df.filter(~is_header & ~is_malformed).drop(
            "malformed_record", "has_known_column"
        ),
        parsed_df.filter(is_malformed).select(*DELIVERY_ORDER, "malformed_record"),
        unread_df.withColumn("reason", F.lit("no_known_column")),
    )


def read_deliveries(
    spark: SparkSession, path: str, schema_ddl: str, **options: int
) -> Deliveries:
    """Read a file or directory and apply ``split_by_validity``; see ``scan_deliveries`` for options."""
    return split_by_validity(scan_deliveries(spark, path, schema_ddl, **options))


def quarantine(
    deliveries: Deliveries, input_dir: str, output_dir: str, kind: str
) -> None:
    """Quarantine ``malformed_<kind>`` and ``unread_files_of_<kind>``, which includes hidden files."""
    _, malformed_df, unread_df = deliveries
    unread_df = unread_df.union(hidden_files(unread_df.sparkSession, input_dir))
    run_concurrently(
        partial(set_aside, malformed_df, output_dir, f"malformed_{kind}"),
        partial(set_aside, unread_df, output_dir, f"unread_files_of_{kind}"),
    )


def hidden_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return ``file_path, reason`` for paths that Spark skips because of a leading ``_`` or ``.``."""
    paths = F.from_json(
        F.lit(json.dumps(filesystem.list_hidden_paths(spark, folder))), "array<string>"
    )
    single_row_df = spark.range(1, numPartitions=1)
    return single_row_df.select(
        F.explode(paths).alias("file_path"), F.lit("hidden_name").alias("reason")
    )


def with_unknown_columns(spark: SparkSession, path: str, schema_ddl: str) -> str:
    """Build DDL for all of an export's header names, typed as string unless in ``schema_ddl``."""
    columns = read_csv(spark, path, schema_ddl).dtypes
    return ", ".join(f"{quoted(name)} {dtype}" for name, dtype in columns)
