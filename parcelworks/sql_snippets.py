"""DuckDB SQL fragments shared by the ``sql`` modules, which provide reference queries for tests.

Constants are deliberately duplicated rather than imported, so tests catch errors in the library's.
"""

_NULL_TOKENS = (
    "'', 'NA', 'N/A', 'n/a', '#N/A', '#N/A N/A', '#NA', '<NA>', 'NULL', 'null', 'None', 'NaN', "
    "'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'"
)
DATE_FORMATS = {
    "yyyy-MM-dd": (r"\d{4}-\d\d-\d\d", "%Y-%m-%d"),
    "yyyy-MM-dd HH:mm:ss": (r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d", "%Y-%m-%d %H:%M:%S"),
    "M/d/yyyy": (r"\d\d?/\d\d?/\d{4}", "%m/%d/%Y"),
    "d/M/yyyy": (r"\d\d?/\d\d?/\d{4}", "%d/%m/%Y"),
    "M-d-yyyy": (r"\d\d?-\d\d?-\d{4}", "%m-%d-%Y"),
    "d-M-yyyy": (r"\d\d?-\d\d?-\d{4}", "%d-%m-%Y"),
}
FX_SERIES_IDS = (
    "('EXUSEU', 'EXUSUK', 'EXJPUS', 'EXCAUS', 'EXSZUS', 'EXUSAL', 'EXINUS', 'EXCHUS')"
)


def strip(text: str) -> str:
    """Build SQL to trim leading and trailing whitespace."""
    whitespace = r"[\t-\r\x1c-\x1f\x85\pZ]"
    return f"regexp_replace({text}, '^{whitespace}+|{whitespace}+$', '', 'g')"


def title(text: str) -> str:
    """Build SQL to title-case a string by capitalizing each run of cased letters."""
    cased_letters = r"\p{Lu}\p{Ll}\p{Lt}"
    tokens = f"regexp_extract_all({text}, '[{cased_letters}]+|[^{cased_letters}]+')"
    return f"array_to_string([upper(run[1]) || lower(run[2:]) FOR run IN {tokens}], '')"


def normalize_text(text: str) -> str:
    """Build SQL to trim and title-case a string."""
    return title(strip(text))


def present(text: str) -> str:
    """Build SQL to convert missing-value tokens to null."""
    return f"CASE WHEN {text} NOT IN ({_NULL_TOKENS}) THEN {text} END"


def number(value: str) -> str:
    """Build SQL to convert NaN to null."""
    return f"nullif({value}, 'NaN'::DOUBLE)"


def to_usd(amount: str) -> str:
    """Build SQL to convert an AED amount to USD."""
    return f"{number(amount)} / 3.67::DOUBLE"


def is_positive_finite(value: str) -> str:
    """Build a SQL predicate that checks for a positive, finite number."""
    return f"({value} > 0 AND isfinite({value}))"


def date(text: str, date_format: str = "yyyy-MM-dd") -> str:
    """Build SQL to parse an entire string as a date in ``date_format``, or null if invalid."""
    regex, strptime_format = DATE_FORMATS[date_format]
    parsed = f"try_strptime({text}, '{strptime_format}')::DATE"
    is_valid = f"regexp_full_match({text}, '{regex}') AND year({parsed}) > 0"
    return f"CASE WHEN {is_valid} THEN {parsed} END"


def detect_date_format(text: str) -> str:
    """Build SQL that returns the name of the first matching date format."""
    when_clauses = (
        f"WHEN {date(text, fmt)} IS NOT NULL THEN '{fmt}'" for fmt in DATE_FORMATS
    )
    return f"CASE {' '.join(when_clauses)} END"


def with_parsed_date(query: str) -> str:
    """Build SQL to add ``parsed_date``, using the format of the first non-null ``instance_date``."""
    first_row = (
        f"FROM ({query}) WHERE instance_date IS NOT NULL ORDER BY row_id LIMIT 1"
    )
    parse_exprs = (
        f"CASE WHEN coalesce(layout = '{fmt}', true) THEN {date('instance_date', fmt)} END"
        for fmt in DATE_FORMATS
    )
    return f"""
        SELECT * EXCLUDE (layout), coalesce({", ".join(parse_exprs)}) AS parsed_date
        FROM (
            SELECT *, (SELECT {detect_date_format("instance_date")} FROM ({first_row})) AS layout FROM ({query}))
    """


def null_counts(query: str) -> str:
    """Build SQL to count the nulls in each column of ``query``."""
    return f"""
        UNPIVOT (SELECT count(*) - count(COLUMNS('.*')) AS '\\0' FROM ({query}))
        ON COLUMNS(*) INTO NAME column_name VALUE null_count
    """


LISTINGS = f"""
SELECT * REPLACE (
    {number("rent")} AS rent, {number("rent_per_sqft")} AS rent_per_sqft,
    {number("area_in_sqft")} AS area_in_sqft,
    {number("latitude")} AS latitude, {number("longitude")} AS longitude)
FROM rental_listings
"""
VALUATIONS = f"""
SELECT * REPLACE ({number("actual_worth")} AS actual_worth, {number("actual_area")} AS actual_area)
FROM valuations
"""
NOT_LAND = "property_type_en IS DISTINCT FROM 'Land'"
ALLOWED_SUBTYPE_FILTER = (
    "property_sub_type_en IN "
    "('Flat', 'Office', 'Villa', 'Hotel Apartment', 'Hotel Rooms', 'Buildings')"
)
