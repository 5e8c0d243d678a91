"""Helpers for comparing Spark results against DuckDB reference queries."""

import math
from importlib import import_module
from importlib.util import find_spec
from pathlib import Path

import duckdb

from parcelworks.reports import discover_reports


def queries_with_sql():
    """Pair each report with the query of the same name in its sibling ``sql`` module."""
    pairs = {}
    for name, report in discover_reports().items():
        module = report.__module__.rpartition(".")[0] + ".sql"
        if find_spec(module) and (
            query := getattr(import_module(module), name.upper(), None)
        ):
            pairs[name] = report, query
    return pairs


def run_duckdb(query, data_dir):
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            if path.stem in query:
                # Use tables, not views: predicate pushdown on Parquet statistics could skip NaNs.
                connection.execute(f"CREATE TABLE {path.stem} AS FROM '{path}'")
        return connection.sql(query).to_arrow_table()


def duckdb_frame(query, data_dir):
    return run_duckdb(query, data_dir).to_pandas()


def _sort_key(row):
    """Return a key that sorts both results consistently; full float precision only breaks ties."""
    non_floats = [(v is not None, v) for v in row if not isinstance(v, float)]
    floats = [v + 0.0 for v in row if isinstance(v, float)]
    rounded, precise = ([f"{v:.{digits}e}" for v in floats] for digits in (5, 16))
    return [v is None for v in row], non_floats, rounded, precise


def _same_value(actual, expected, tolerance):
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=1e-12
        )
    return actual == expected


def assert_same_rows(actual, expected, tolerance=1e-9):
    """Assert rows match in any order, with a float tolerance for summation order differences."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        pairs = zip(actual_row, expected_row, strict=True)
        assert all(
            _same_value(a, b, tolerance) for a, b in pairs
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(df, query, data_dir):
    actual = df.toArrow()
    expected = run_duckdb(query, data_dir)
    schemas = [
        [(field.name, field.type) for field in t.schema] for t in (actual, expected)
    ]
    assert schemas[0] == schemas[1], f"{schemas[0]} != {schemas[1]}"
    assert_same_rows(
        *(zip(*table.to_pydict().values()) for table in (actual, expected))
    )
