"""DuckDB reference queries that fully recompute the change feed jobs' final state for tests."""

from parcelworks.sales.sql import built, cleaned
from parcelworks.sql_snippets import number, strip

_RECORD_COLUMNS = f"""
    procedure_number, property_id, instance_date, row_status_code, property_type_en,
    property_sub_type_en, area_name_en,
    {number("actual_worth")} AS actual_worth, {number("actual_area")} AS actual_area
"""

VALID_CHANGES = f"""
SELECT DISTINCT *,
    if(change_type = 'delete', 'DELETED', upper({strip("row_status_code")})) AS status
FROM valuation_changes WHERE procedure_number IS NOT NULL AND change_type IN ('upsert', 'delete')
"""

VALUATION_UPSERT = f"""
WITH deciding AS (
    SELECT * FROM ({VALID_CHANGES})
    QUALIFY row_number() OVER (
        PARTITION BY procedure_number ORDER BY changed_at DESC, change_id DESC) = 1
)
SELECT {_RECORD_COLUMNS}, change_id AS last_change_id FROM deciding WHERE change_type = 'upsert'
UNION ALL
SELECT {_RECORD_COLUMNS}, NULL FROM valuations ANTI JOIN deciding USING (procedure_number)
WHERE procedure_number IS NOT NULL
QUALIFY row_id = max(row_id) OVER (PARTITION BY procedure_number)
"""

VALUATION_STATUS_HISTORY = f"""
WITH steps AS (
    SELECT *, row_number() OVER history = 1 OR status IS DISTINCT FROM lag(status) OVER history
        AS is_start
    FROM ({VALID_CHANGES})
    WINDOW history AS (PARTITION BY procedure_number ORDER BY changed_at, change_id)
), versions AS (
    SELECT *, count(*) FILTER (is_start) OVER (
        PARTITION BY procedure_number ORDER BY changed_at, change_id)::INT AS version_no
    FROM steps
)
SELECT procedure_number, version_no, status, min(changed_at) AS valid_from,
    lead(min(changed_at)) OVER (PARTITION BY procedure_number ORDER BY version_no) AS valid_to,
    count(*) AS changes
FROM versions GROUP BY procedure_number, version_no, status
"""

EXPORTED_SALES = cleaned(built("FROM valuations", iso_dates=True))
_CURRENT_SALES = cleaned(built(VALUATION_UPSERT, iso_dates=True))

PRICE_SUMMARY_INCREMENTAL = f"""
SELECT year, area_name_en, property_sub_type_en, count(*) AS sales,
    avg(actual_worth) AS average_sales_price
FROM ({_CURRENT_SALES}) GROUP BY ALL
"""

SALES_YEAR_BACKFILL = f"""
SELECT year, property_sub_type_en, count(*) AS sales, avg(actual_worth) AS average_sales_price
FROM (
    SELECT * FROM ({EXPORTED_SALES}) WHERE year NOT IN (2024, 2025)
    UNION ALL BY NAME
    SELECT * FROM ({_CURRENT_SALES}) WHERE year IN (2024, 2025))
GROUP BY ALL
"""

VALUATION_EXPORT_DIFF = f"""
SELECT *, if(new_copies > old_copies, 'added', 'removed') AS change
FROM (
    SELECT * EXCLUDE (is_new), count(*) FILTER (NOT is_new) AS old_copies,
        count(*) FILTER (is_new) AS new_copies
    FROM (
        SELECT {_RECORD_COLUMNS}, false AS is_new FROM valuations
        UNION ALL SELECT {_RECORD_COLUMNS}, true FROM ({VALUATION_UPSERT}))
    GROUP BY ALL)
WHERE old_copies <> new_copies
"""
