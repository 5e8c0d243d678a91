"""DuckDB SQL reference implementations of the readers and writers, run on archived file text."""

from parcelworks.sources.tables import LISTING_RECORD_SCHEMA, VALUATION_RECORD_SCHEMA
from parcelworks.sql_snippets import date, number, present


def _parse_columns(schema: str) -> list[list[str]]:
    return [field.split() for field in schema.split(", ")]


def _split_fields_sql(line: str) -> str:
    raw_fields = f"""regexp_extract_all({line} || ',', '((?:"[^"]*"|[^",])*),', 1)"""
    return f"""[if(f[1] = '"', replace(f[2:-2], '""', '"'), f) FOR f IN {raw_fields}]"""


def _split_header_sql(table: str) -> str:
    lines = (
        r"""regexp_extract_all(ltrim(content, chr(65279)), '(?:"[^"]*"|[^"\r\n])+')"""
    )
    return f"""
        SELECT *, coalesce({_split_fields_sql("lower(lines[1])")}, []) AS header, lines[2:] AS body
        FROM (SELECT *, coalesce({lines}, []) AS lines FROM {table})
    """


def records(table: str, schema: str) -> str:
    """Build SQL for the well-formed records of correctly quoted CSV files, typed by header name."""

    def cast_column(name: str, data_type: str) -> str:
        text = present(f"fields[list_position(header, '{name}')]")
        if data_type == "bigint":
            text = f"CASE WHEN TRY_CAST({text} AS DOUBLE) % 1 = 0 THEN {text} END"
        return f"TRY_CAST({text} AS {data_type}) AS {name}"

    return f"""
        SELECT file_id, record_no, {", ".join(cast_column(*field) for field in _parse_columns(schema))}
        FROM (
            SELECT file_id, header, unnest([{_split_fields_sql("line")} FOR line IN body]) AS fields,
                generate_subscripts(body, 1) AS record_no
            FROM ({_split_header_sql(table)}))
        WHERE len(fields) <= len(header)
    """


def _audit_sql(table: str, schema: str) -> str:
    expected = str([name for name, _ in _parse_columns(schema)])

    def diff_columns(left: str, right: str) -> str:
        difference = f"[name FOR name IN {left} IF NOT list_contains({right}, name)]"
        return f"array_to_string(list_sort(list_distinct({difference})), ',')"

    return f"""
        SELECT '{table}' AS feed, file_id, file_name, len(body)::INT AS records,
            len([n FOR n IN widths IF n > len(header)])::INT AS malformed_records,
            len([n FOR n IN widths IF n < len(header)])::INT AS short_records,
            {diff_columns(expected, "header")} AS absent, {diff_columns("header", expected)} AS unknown
        FROM (SELECT *, [len({_split_fields_sql("line")}) FOR line IN body] AS widths FROM ({_split_header_sql(table)}))
    """


def _extra_fields_sql(table: str, schema: str = "") -> str:
    """Build SQL to unpivot each well-formed record's fields not in ``schema``, or nulls if none."""
    known_cols = str([name for name, _ in _parse_columns(schema)] if schema else [])
    return f"""
        SELECT '{table}' AS source, file_id, record_no, name,
            {present("fields[list_position(header, name)]")} AS value
        FROM (
            SELECT *, unnest(if(others = [], [NULL], others)) AS name
            FROM (
                SELECT file_id, header, unnest([{_split_fields_sql("line")} FOR line IN lines]) AS fields,
                    generate_subscripts(lines, 1) - 1 AS record_no,
                    [name FOR name IN header IF NOT list_contains({known_cols}, name)] AS others
                FROM ({_split_header_sql(table)}))
            WHERE len(fields) <= len(header))
    """


def _inferred_type_sql(share_tenths: int) -> str:
    return f"""
        CASE WHEN filled = 0 THEN 'string'
            WHEN 10 * numbers >= {share_tenths} * filled THEN if(wholes = numbers, 'bigint', 'double')
            WHEN 10 * dates >= {share_tenths} * filled THEN 'date' ELSE 'string' END
    """


def csv_round_trip_columns(schema: str) -> str:
    """Build a SELECT list that simulates writing the columns to CSV and reading them back."""
    converters = {"string": present, "double": number, "bigint": str}
    return ", ".join(
        f"{converters[t](name)} AS {name}" for name, t in _parse_columns(schema)
    )


VALUATION_CSV_SCAN = records("valuation_files", VALUATION_RECORD_SCHEMA)
LISTING_CSV_SCAN = records("listing_files", LISTING_RECORD_SCHEMA)

DELIVERY_AUDIT = f"""
{_audit_sql("valuation_files", VALUATION_RECORD_SCHEMA)} UNION ALL {_audit_sql("listing_files", LISTING_RECORD_SCHEMA)}
"""

RENT_INDEX_SCAN = r"""
SELECT segment, month_start,
    average_monthly_rent_aed AS monthly_rent_aed, average_annual_rent_aed AS annual_rent_aed,
    coalesce(average_annual_rent_aed = 12::HUGEINT * average_monthly_rent_aed, false) AS consistent
FROM (
    SELECT *, regexp_replace(file_name, '\.csv$', '') AS segment,
        make_date(year, month(try_strptime(date, '%m/%d/%y')), 1) AS month_start
    FROM rent_index
    WHERE year BETWEEN 1000 AND 9999 AND regexp_full_match(date, '\d\d?/\d\d?/\d\d'))
WHERE month_start IS NOT NULL
QUALIFY row_id = max(row_id) OVER (PARTITION BY segment, month_start)
"""

DELIVERY_EXTRA_FIELDS = f"""
SELECT source, file_id, record_no, name AS field_name, value AS field_value
FROM (
    {_extra_fields_sql("valuation_files", VALUATION_RECORD_SCHEMA)}
    UNION ALL {_extra_fields_sql("listing_files", LISTING_RECORD_SCHEMA)})
WHERE record_no > 0
"""

EXTRA_FIELD_USAGE = f"""
SELECT source, field_name, count(DISTINCT file_id) AS files, count(*) AS records,
    count(field_value) AS filled, min(file_id) AS first_file_id, max(file_id) AS last_file_id
FROM ({DELIVERY_EXTRA_FIELDS}) WHERE field_name IS NOT NULL GROUP BY ALL
"""

UNDECLARED_CSV_TO_TABLE = rf"""
WITH readings AS (
    SELECT source, name AS column_name, if(record_no > 0, value, NULL) AS written,
        CASE WHEN regexp_full_match(written, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
            THEN TRY_CAST(written AS DOUBLE) END AS number,
        CASE WHEN regexp_full_match(written, '[+-]?\d+')
            THEN TRY_CAST(written AS BIGINT) END AS whole,
        {date("written")} AS day
    FROM ({_extra_fields_sql("valuation_files")} UNION ALL {_extra_fields_sql("listing_files")})
), counts AS (
    SELECT source, column_name, count(written) AS filled, count(number) AS numbers,
        count(whole) AS wholes, count(day) AS dates, max(number) AS top, max(day) AS last_day
    FROM readings GROUP BY ALL
)
SELECT source, column_name, filled, {_inferred_type_sql(9)} AS column_type,
    {_inferred_type_sql(10)} AS strict_type,
    filled - CASE column_type WHEN 'string' THEN filled WHEN 'date' THEN dates ELSE numbers END
        AS misfits,
    if(column_type IN ('bigint', 'double'), top, NULL) AS max_number,
    if(column_type = 'date', last_day, NULL) AS max_date
FROM counts
"""
