"""DuckDB reference queries that compute the expected results for end-to-end job tests."""

from parcelworks.fx.sql import USD_RATES
from parcelworks.rentals import sql
from parcelworks.rentals.sql import CITY_RENTALS, CLEAN_RENTALS, in_city
from parcelworks.sales.sql import SALES, built, cleaned
from parcelworks.sources.sql import LISTING_CSV_SCAN, VALUATION_CSV_SCAN
from parcelworks.sql_snippets import (
    LISTINGS,
    VALUATIONS,
    date,
    null_counts,
    present,
    to_usd,
)


def _with_source_row_id(source_sql: str) -> str:
    return f"SELECT [file_id, record_no] AS row_id, * EXCLUDE (file_id, record_no) FROM ({source_sql})"


def _stage_metrics_sql(stage: str, source_sql: str) -> str:
    return f"""
        SELECT '{stage}' AS stage, column_name, (SELECT count(*) FROM ({source_sql})) AS row_count,
            null_count
        FROM ({null_counts(source_sql)})
        WHERE column_name NOT IN ('row_id', 'row_label', 'parsed_date', 'year')
    """


SALES_FILES_TO_REPORTS = f"""
WITH sales AS ({cleaned(built(_with_source_row_id(VALUATION_CSV_SCAN)))})
SELECT 'subtype' AS report, year, property_sub_type_en AS group_name,
    avg(actual_worth) AS average_sales_price
FROM sales GROUP BY ALL
UNION ALL
SELECT 'area', year, {present("area_name_en")}, avg(actual_worth) FROM sales GROUP BY ALL
"""

RENTAL_FILES_TO_EXPORT = f"""
SELECT row_label, row_id[1] AS file_id, row_id[2] AS record_no, * EXCLUDE (row_label, row_id)
FROM ({sql.cleaned(in_city(_with_source_row_id(LISTING_CSV_SCAN)))})
"""

MONTHLY_FX = f"""
SELECT strftime(obs_date, '%-m/%-d/%y') AS date, year(obs_date)::INT AS year,
    monthname(obs_date) AS month, * EXCLUDE (obs_date)
FROM ({USD_RATES}) ORDER BY obs_date
"""

MARKET_REFRESH_RESTART = f"""
SELECT unnest(['clean_sales_csv', 'sales_data']) AS output_name, count(*) AS row_count,
    1 AS published_by_run
FROM ({SALES})
UNION ALL SELECT 'rental_data', count(*), 2 FROM ({CITY_RENTALS})
UNION ALL SELECT 'clean_rentals_csv', count(*), 2 FROM ({CLEAN_RENTALS})
UNION ALL SELECT 'monthly_fx_csv', count(*), 2 FROM ({USD_RATES})
"""

DASHBOARD_STAR_SCHEMA = f"""
WITH facts AS (
    SELECT nullif(area_name_en, '') AS area_name, parsed_date AS day, true AS is_sale,
        actual_worth AS amount
    FROM ({SALES})
    UNION ALL
    SELECT nullif(clean.location, ''), {date("posting.posted_date")}, false, clean.rent
    FROM ({CLEAN_RENTALS}) AS clean JOIN rental_listings AS posting USING (row_id)
), cells AS (
    SELECT area_name, date_trunc('month', day)::DATE AS month_start,
        count(*) FILTER (is_sale) AS sales, avg(amount) FILTER (is_sale) AS average_sales_price,
        count(*) FILTER (NOT is_sale) AS listings, avg(amount) FILTER (NOT is_sale) AS avg_rent
    FROM facts GROUP BY ALL
)
SELECT if(area_name IS NULL, 0, dense_rank() OVER (ORDER BY area_name NULLS LAST)) AS area_key,
    cells.*, usd_eur
FROM cells LEFT JOIN ({USD_RATES}) ON obs_date = month_start
"""

_DATED_VALUATIONS = (
    f"SELECT * REPLACE (parsed_date AS instance_date) FROM ({built(VALUATIONS)})"
)
CLEANING_RUN_METRICS = f"""
{_stage_metrics_sql("built_properties", _DATED_VALUATIONS)}
UNION ALL {_stage_metrics_sql("clean_sales", SALES)}
UNION ALL {_stage_metrics_sql("city_rentals", CITY_RENTALS)}
UNION ALL {_stage_metrics_sql("distinct_rentals", sql.distinct(CITY_RENTALS))}
UNION ALL {_stage_metrics_sql("clean_rentals", CLEAN_RENTALS)}
"""

STORED_TABLE_MAINTENANCE = f"""
WITH homes AS (SELECT city, {to_usd("rent")} AS rent FROM ({LISTINGS}))
SELECT unnest(stages) AS stage_no, * EXCLUDE (stages)
FROM (
    SELECT [1] AS stages, 'rental_data' AS table_name, true AS present, count(*) AS row_count,
        avg(rent) AS avg_rent
    FROM homes
    UNION ALL SELECT [2, 3], 'rental_data', true, count(*), avg(rent) FROM ({CITY_RENTALS})
    UNION ALL SELECT [4, 5], 'rental_data', true, count(*), avg(rent) FROM ({CITY_RENTALS})
        WHERE rent >= 25000
    UNION ALL SELECT [2, 3, 4], 'removed_rentals', true, count(*), avg(rent) FROM homes
        WHERE city <> 'Dubai'
    UNION ALL SELECT [1, 5], 'removed_rentals', false, NULL, NULL)
"""
