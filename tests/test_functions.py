import datetime as dt
from math import inf, nan

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType

from parcelworks import functions
from tests.helpers import rows, table

WHITE_SPACE = "".join(c for c in map(chr, range(0x3001)) if c.isspace())
ALPHABET = "abzABZ  019-'(.$\\" + WHITE_SPACE + "éÉāÎßǆǅŉﬁª²\u02bcⅰحي語😀\u0301"


def evaluate(spark, expression, values, ddl="v string"):
    inputs = [value if isinstance(value, tuple) else (value,) for value in values]
    return rows(table(spark, ddl, inputs).select(expression.alias("result")), "result")


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(st.lists(st.text(ALPHABET, max_size=12), min_size=60, max_size=60))
def test_text_functions_match_python(spark, samples):
    expression = F.array(
        functions.strip("v"),
        functions.title_case("v"),
        functions.tidy("v"),
        functions.normalize_key("v"),
    )
    normalized = [sample.strip().title() for sample in samples]
    expected = [
        [s.strip(), s.title(), text, text or None]
        for s, text in zip(samples, normalized)
    ]
    assert evaluate(spark, expression, samples) == expected


def test_tidy_fast_paths_match_python(spark):
    samples = [
        "Unit",
        "Al Bay 2",
        "Al Bay ",
        "AL BAY",
        " al  bay",
        "Al-Bay2nd",
        "AlBay",
        "A\n",
        "",
    ]
    assert evaluate(spark, functions.tidy("v"), samples) == [
        s.strip().title() for s in samples
    ]


def test_tidy_handles_long_strings(spark):
    samples = ["Word " * 40_000 + "end", "a" + " " * 200_000 + "b\t"]
    assert evaluate(spark, functions.tidy("v"), samples) == [
        s.strip().title() for s in samples
    ]


def test_tidy_preserves_null_unless_converted_to_text(spark):
    expression = F.array(functions.tidy("v"), functions.tidy(functions.to_text("v")))
    assert evaluate(spark, expression, [None]) == [[None, "Nan"]]


def test_missing_value_tokens_are_matched_exactly(spark):
    actual = evaluate(
        spark,
        functions.missing_to_null("v"),
        ["NA", "#N/A N/A", "", "Nan", " NA", "na"],
    )
    assert actual == [None, None, None, "Nan", " NA", "na"]


def test_detects_first_date_format_matching_entire_value(spark):
    cases = {
        "2020-02-29": "yyyy-MM-dd",
        "2020-02-03 23:59:59": "yyyy-MM-dd HH:mm:ss",
        "3/2/2020": "M/d/yyyy",
        "13/02/2020": "d/M/yyyy",
        "03-02-2020": "M-d-yyyy",
        "13-2-2020": "d-M-yyyy",
    }
    invalid = [
        "2021-02-29",
        "2020-2-3",
        " 2020-02-03",
        "2020-02-03\n",
        "2020-02-03 24:00:00",
    ]
    cases |= dict.fromkeys(
        [*invalid, "٢٠٢٠-٠٢-٠٣", "3/2/20", "0000-01-01", "2020", None]
    )
    assert evaluate(spark, functions.fitting_layout("v"), cases) == list(cases.values())


def test_parse_date_accepts_custom_spark_pattern(spark):
    parsed = evaluate(
        spark, functions.parse_date("v", "dd MMM yyyy"), ["17 Mar 2018", "pending"]
    )
    assert parsed == [dt.date(2018, 3, 17), None]


def test_date_formats(spark):
    formatted = F.array(
        functions.format_padded_date("v"),
        functions.format_short_date("v"),
        functions.month_name("v"),
    )
    actual = evaluate(spark, formatted, [dt.date(2009, 1, 5), None], "v date")
    assert actual == [["01/05/2009", "1/5/09", "January"], [None] * 3]


def test_ratio_follows_floating_point_division_with_null_for_nan(spark):
    cases = {
        (10.0, 4.0): 2.5,
        (10.0, 0.0): inf,
        (-10.0, 0.0): -inf,
        (3.0, -0.0): -inf,
        (0.0, 0.0): None,
        (10.0, None): None,
        (inf, inf): None,
        (nan, 1.0): None,
    }
    actual = evaluate(spark, functions.ratio("a", "b"), cases, "a double, b double")
    assert actual == list(cases.values())


def test_nan_and_infinity_are_not_finite(spark):
    predicates = F.array(functions.is_finite("v"), functions.is_positive_finite("v"))
    actual = evaluate(spark, predicates, [1.0, 0.0, nan, inf, -inf], "v double")
    assert actual == [[True, True], [True, False], *[[False, False]] * 3]


def test_parse_number_accepts_only_plain_numeric_strings(spark):
    cases = {
        "12": (12.0, 12),
        " -3.0 ": (-3.0, -3),
        "1.5E3": (1500.0, 1500),
        ".5": (0.5, None),
        "9007199254740993": (9007199254740992.0, 9007199254740993),
        "99999999999999999999": (1e20, None),
        "-Infinity": (-inf, None),
    }
    cases |= dict.fromkeys(
        ["1,200", "12d", "0x1p3", "NaN", "12 approx", "-"], (None, None)
    )
    parsed = F.struct(
        functions.parse_number("v", DoubleType()),
        functions.parse_number("v", LongType()),
    )
    assert evaluate(spark, parsed, cases) == list(cases.values())


def test_great_circle_distance_across_antimeridian_and_pole(spark):
    distance = functions.great_circle_distance_m(
        functions.to_ecef("a", "b"), functions.to_ecef("c", "d")
    )
    point_pairs = [
        (0.0, 179.5, 0.0, -179.5),
        (89.5, 0.0, 89.5, 180.0),
        (0.0, 0.0, 0.0, 180.0),
    ]
    metres_per_degree = 111_194.9266
    actual = evaluate(
        spark, distance, point_pairs, "a double, b double, c double, d double"
    )
    assert actual == pytest.approx(
        [metres_per_degree, metres_per_degree, 180 * metres_per_degree]
    )
