"""Column expressions for cleaning strings, numbers, dates and coordinates."""

import json
import math
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, IntegralType

ColumnOrName = Column | str

# Tokens treated as null in CSV files; matched exactly.
MISSING_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "<NA>",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

_SPACE = r"[\s\x1c-\x1f]"
# The lookbehind ensures each interior whitespace run is tried once, keeping matching linear-time.
_OUTER_SPACE = rf"(?U)\A{_SPACE}++|{_SPACE}(?<!{_SPACE}{_SPACE}){_SPACE}*+\z"
_CASED = r"[\p{IsLowercase}\p{IsUppercase}\p{IsTitlecase}]"
# U+02BC is the only uncased character that can start a run after capitalisation.
_INSERTED_SPACE = rf" (?=\u02bc?{_CASED})"
_ALREADY_NORMALIZED = r"\A(?:[A-Z][a-z]*+(?:[ -@]++|\z))++(?<! )\z"
_PLAIN_WORDS = r"\A[A-Za-z ]*+\z"

_WHOLE_NUMBER = r"\A\s*+[+-]?\d++\s*+\z"
_NUMBER = r"(?i)\A\s*+[+-]?(?:(?:\d++\.?\d*+|\.\d++)(?:e[+-]?\d++)?|inf|infinity)\s*+\z"

ISO_DATE = "yyyy-MM-dd"
PADDED_DATE = "MM/dd/yyyy"
MIXED_LAYOUTS = "mixed"

# Input date formats in priority order, each mapped to its validation regex.
_DATE_LAYOUT_PATTERNS = {
    "yyyy-MM-dd": r"(?!0000)\d{4}-\d\d-\d\d",
    "yyyy-MM-dd HH:mm:ss": r"(?!0000)\d{4}-\d\d-\d\d (?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d",
    "M/d/yyyy": r"\d\d?/\d\d?/(?!0000)\d{4}",
    "d/M/yyyy": r"\d\d?/\d\d?/(?!0000)\d{4}",
    "M-d-yyyy": r"\d\d?-\d\d?-(?!0000)\d{4}",
    "d-M-yyyy": r"\d\d?-\d\d?-(?!0000)\d{4}",
}
DATE_LAYOUTS = tuple(_DATE_LAYOUT_PATTERNS)
# Less common formats, tried only when explicitly requested.
_DATE_LAYOUT_PATTERNS |= {
    "yyyy/MM/dd": r"(?!0000)\d{4}/\d\d/\d\d",
    "yyyyMMdd": r"(?!0000)\d{8}",
    "d MMM yyyy": r"\d\d? [A-Za-z]{3} (?!0000)\d{4}",
}
ALL_DATE_LAYOUTS = tuple(_DATE_LAYOUT_PATTERNS)

EARTH_RADIUS_M = 6_371_000.0
AXES = ("x", "y", "z")


# Column reference helpers.


def quoted(name: str) -> str:
    """Backtick-quote a column name so that dots and spaces are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def as_column(column: ColumnOrName) -> Column:
    """Convert a literal column name to a Column; return an existing Column unchanged."""
    return column if isinstance(column, Column) else F.col(quoted(column))


def columns_except(df: DataFrame, names: Iterable[str]) -> list[str]:
    """List the columns of ``df`` that are not in ``names``, ignoring case as Spark does."""
    excluded = {name.lower() for name in names}
    return [name for name in df.columns if name.lower() not in excluded]


# String normalisation matching Python's ``str.strip`` and ``str.title``.
#
# Spark's ``trim`` removes only ASCII spaces, and ``initcap`` treats only those as word boundaries.
# Normalised names are used as grouping keys, so the difference would affect every report.


def strip(text: ColumnOrName) -> Column:
    """Remove leading and trailing Unicode whitespace, including tabs and non-breaking spaces."""
    return F.regexp_replace(as_column(text), _OUTER_SPACE, "")


def _capitalise_runs(text: ColumnOrName) -> Column:
    """Capitalise each run of cased letters, prepending a space as a boundary for ``initcap``."""
    return F.initcap(F.regexp_replace(as_column(text), f"{_CASED}+", " $0"))


def title_case(text: ColumnOrName) -> Column:
    """Capitalise every run of cased letters: ``1st AL-bay`` becomes ``1St Al-Bay``."""
    return F.regexp_replace(_capitalise_runs(text), _INSERTED_SPACE, "")


def tidy(text: ColumnOrName) -> Column:
    """Strip and title-case a string. Two fast paths skip regex replacement for most values."""
    text = as_column(text)
    return (
        F.when(text.rlike(_ALREADY_NORMALIZED), text)
        .when(text.rlike(_PLAIN_WORDS), F.initcap(F.trim(text)))
        .otherwise(
            F.regexp_replace(
                _capitalise_runs(text), f"{_OUTER_SPACE}|{_INSERTED_SPACE}", ""
            )
        )
    )


def normalize_key(text: ColumnOrName) -> Column:
    """Normalise a string for use as a join key. Blank strings become null so they never match."""
    text = as_column(text)
    return F.when(~text.rlike(rf"(?U)\A{_SPACE}*+\z"), tidy(text))


def to_text(value: ColumnOrName) -> Column:
    """Cast to string, replacing null with the string ``nan``."""
    return F.coalesce(as_column(value).cast("string"), F.lit("nan"))


def missing_to_null(text: ColumnOrName) -> Column:
    """Replace missing-value tokens with null, leaving other strings unchanged."""
    text = as_column(text)
    return F.when(~text.isin(*MISSING_TOKENS), text)


# Safe arithmetic: division by zero, NaN and unparseable numbers never raise.


def nan_to_null(value: ColumnOrName) -> Column:
    """Replace NaN with null. Spark sorts NaN above every number and propagates it through sums."""
    return F.nanvl(as_column(value), F.lit(None))


def is_finite(value: ColumnOrName) -> Column:
    """Return whether a number is neither infinite nor NaN."""
    return F.abs(as_column(value)) < math.inf


def is_positive_finite(value: ColumnOrName) -> Column:
    """Return whether a value is positive and finite, as required for prices, sizes and rates."""
    value = as_column(value)
    return (value > 0) & (value < math.inf)


def positive_finite_or_null(value: ColumnOrName) -> Column:
    """Return the value if it is positive and finite, otherwise null."""
    return F.when(is_positive_finite(value), as_column(value))


def ratio(
    numerator: ColumnOrName, denominator: ColumnOrName, *, infinite: bool = True
) -> Column:
    """Divide safely: x/0 returns signed infinity, or null if not ``infinite``. 0/0 is null."""
    numerator = as_column(numerator)
    denominator = as_column(denominator)
    div_by_zero_result = (
        numerator * F.pow(denominator, -1.0) if infinite else F.lit(None)
    )
    return nan_to_null(
        F.coalesce(F.try_divide(numerator, denominator), div_by_zero_result)
    )


def reciprocal(value: ColumnOrName) -> Column:
    """Return ``1 / value``, e.g. to invert an exchange rate. Zero returns infinity."""
    return ratio(F.lit(1.0), value)


def replace_value(value: ColumnOrName, old: float, new: float) -> Column:
    """Replace ``old`` with ``new``, preserving nulls."""
    value = as_column(value)
    return F.when(value == old, new).otherwise(value)


def per_unit(amount: ColumnOrName, units: ColumnOrName) -> Column:
    """Divide an amount by a room count, treating zero rooms (a studio) as one."""
    return as_column(amount) / replace_value(units, 0, 1)


def parse_number(text: ColumnOrName, data_type: DataType) -> Column:
    """Parse a decimal string, returning null if it is invalid, or fractional for an integral type.

    A plain cast would also accept Java literals such as ``12d`` and ``0x1p3``.
    """
    text = as_column(text)
    if not isinstance(data_type, IntegralType):
        return F.when(text.rlike(_NUMBER), text.try_cast(data_type))
    number = F.when(text.rlike(_NUMBER), text.try_cast("double"))
    return F.when(text.rlike(_WHOLE_NUMBER), text.try_cast(data_type)).when(
        number % 1 == 0, number.try_cast(data_type)
    )


def constant_array(values: Iterable[float]) -> Column:
    """Build an array literal of doubles, avoiding the per-element JVM calls made by ``lit``."""
    return F.from_json(
        F.lit(json.dumps([float(value) for value in values])), "array<double>"
    )


# Strict date parsing and output date formatting.


def parse_date(
    text: ColumnOrName,
    date_format: str = ISO_DATE,
    formats: Sequence[str] = DATE_LAYOUTS,
) -> Column:
    """Parse the entire untrimmed string as a date in ``date_format``, returning null if invalid.

    ``date_format`` is one of ``DATE_LAYOUTS``, any other Spark datetime pattern, or
    ``MIXED_LAYOUTS`` to parse each value with the first matching entry in ``formats``.
    """
    text = as_column(text)
    if date_format == MIXED_LAYOUTS:
        return F.coalesce(*(parse_date(text, fmt) for fmt in formats))
    if date_format not in _DATE_LAYOUT_PATTERNS:
        return F.try_to_date(text, date_format)
    parsed = (
        text.try_cast("date")
        if date_format.startswith(ISO_DATE)
        else F.try_to_date(text, date_format)
    )
    return F.when(text.rlike(rf"\A{_DATE_LAYOUT_PATTERNS[date_format]}\z"), parsed)


def fitting_layout(text: ColumnOrName, formats: Sequence[str] = DATE_LAYOUTS) -> Column:
    """Return the first date format in ``formats`` that parses each value, or null if none does."""
    matches = (F.when(parse_date(text, fmt).isNotNull(), fmt) for fmt in formats)
    return F.coalesce(*matches)


def format_padded_date(date: ColumnOrName) -> Column:
    """Format a date as ``01/31/2020``."""
    return F.date_format(date, PADDED_DATE)


def format_short_date(date: ColumnOrName) -> Column:
    """Format a date as ``1/31/20``."""
    return F.date_format(date, "M/d/yy")


def month_name(date: ColumnOrName) -> Column:
    """Return the full English month name of a date."""
    return F.date_format(date, "MMMM")


def month_index(date: ColumnOrName) -> Column:
    """Return a sequential month index across years, for window range frames in calendar months."""
    return F.year(date) * 12 + F.month(date) - 1


# Geospatial helpers using a spherical Earth model.


def is_valid_coordinate(
    latitude: ColumnOrName = "latitude", longitude: ColumnOrName = "longitude"
) -> Column:
    """Return whether coordinates are in range and not (0, 0), which portals use for "unknown"."""
    latitude = as_column(latitude)
    longitude = as_column(longitude)
    in_range = latitude.between(-90, 90) & longitude.between(-180, 180)
    return in_range & ((latitude != 0) | (longitude != 0))


def to_ecef(latitude: ColumnOrName, longitude: ColumnOrName) -> Column:
    """Convert coordinates to Earth-centred, Earth-fixed (ECEF) ``(x, y, z)`` in metres.

    ECEF coordinates need no special handling at the poles or the antimeridian.
    """
    latitude = F.radians(latitude)
    longitude = F.radians(longitude)
    xy_radius = EARTH_RADIUS_M * F.cos(latitude)
    return F.struct(
        (xy_radius * F.cos(longitude)).alias("x"),
        (xy_radius * F.sin(longitude)).alias("y"),
        (EARTH_RADIUS_M * F.sin(latitude)).alias("z"),
    )


def chord_distance_m(point_a: Column, point_b: Column) -> Column:
    """Return the Euclidean distance in metres between two ``to_ecef`` points."""
    dx, dy, dz = (point_a[axis] - point_b[axis] for axis in AXES)
    return F.sqrt(dx * dx + dy * dy + dz * dz)


def great_circle_distance_m(point_a: Column, point_b: Column) -> Column:
    """Return the great-circle distance in metres between two ``to_ecef`` points."""
    diameter = 2 * EARTH_RADIUS_M
    half_angle_sine = chord_distance_m(point_a, point_b) / diameter
    return diameter * F.asin(
        F.when(half_angle_sine > 1, 1.0).otherwise(half_angle_sine)
    )
