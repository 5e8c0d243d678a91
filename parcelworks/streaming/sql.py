"""DuckDB batch queries that compute the expected final state of each streaming job for tests."""

from parcelworks.changes.sql import EXPORTED_SALES, VALID_CHANGES
from parcelworks.fx.sql import LATEST_QUOTES
from parcelworks.rentals.sql import RENTALS_ABOVE_FLOOR
from parcelworks.sales.sql import PRICED_SALES, built, cleaned
from parcelworks.sources.sql import VALUATION_CSV_SCAN
from parcelworks.sql_snippets import date, is_positive_finite, to_usd

_FIRST_DELIVERIES = f"""
SELECT file_name, * EXCLUDE (file_name, file_id) FROM ({VALUATION_CSV_SCAN})
JOIN (SELECT file_name, min(file_id) AS file_id FROM valuation_files GROUP BY ALL) USING (file_id)
"""
_UPSERTS = "SELECT DISTINCT * FROM valuation_changes WHERE change_type = 'upsert'"

STREAM_VALUATION_FILES = f"""
SELECT * EXCLUDE (parsed_date, year) FROM ({cleaned(built(_FIRST_DELIVERIES, iso_dates=True))})
"""

STREAM_AVG_PRICE_BY_YEAR_AREA = f"""
SELECT year, area_name_en, count(*) AS sales, avg(actual_worth) AS average_sales_price
FROM ({EXPORTED_SALES}) GROUP BY ALL
"""

STREAM_DISTINCT_LISTINGS = (
    f"SELECT DISTINCT * EXCLUDE (row_id) FROM ({RENTALS_ABOVE_FLOOR})"
)

STREAM_FX_UPSERT = LATEST_QUOTES

STREAM_DAILY_STATUS_COUNTS = f"""
SELECT changed_at::DATE AS change_date, status, count(*) AS changes,
    sum({to_usd("actual_worth")}) FILTER ({is_positive_finite("actual_worth")}) AS total_worth
FROM ({VALID_CHANGES}) GROUP BY ALL
"""

STREAM_COMPLETION_TIMES = f"""
WITH changes AS ({VALID_CHANGES}), entries AS (
    SELECT procedure_number, min(changed_at) AS entered_at
    FROM changes WHERE status = 'ENTERED' GROUP BY ALL
)
SELECT entries.*, min(changed_at) AS completed_at,
    (epoch_us(completed_at) - epoch_us(entered_at)) // 1000000 AS seconds_taken
FROM entries LEFT JOIN changes ON changes.procedure_number = entries.procedure_number
    AND status = 'COMPLETED' AND changed_at BETWEEN entered_at AND entered_at + INTERVAL 720 HOURS
GROUP BY entries.procedure_number, entered_at
"""

STREAM_PRICE_ALERTS = f"""
SELECT change_id, procedure_number, worth_per_sqft, benchmark,
    worth_per_sqft / benchmark AS price_ratio
FROM ({cleaned(built(_UPSERTS, iso_dates=True))})
JOIN (
    SELECT year, area_name_en, property_sub_type_en, median(worth_per_sqft) AS benchmark
    FROM ({PRICED_SALES}) GROUP BY ALL
) USING (year, area_name_en, property_sub_type_en)
WHERE {is_positive_finite("actual_worth")} AND {is_positive_finite("actual_area")}
    AND (price_ratio > 1.3 OR price_ratio < 0.7)
"""

STREAM_POSTING_REVIEWS = f"""
SELECT posting.row_id, review_id, posted_at, reviewed_at, verdict,
    (epoch_us(reviewed_at) - epoch_us(posted_at)) // 1000000 AS seconds_waited
FROM (SELECT row_id, ({date("posted_date")})::TIMESTAMP AS posted_at FROM rental_listings) posting
LEFT JOIN listing_reviews AS review ON review.row_id = posting.row_id
    AND reviewed_at BETWEEN posted_at AND posted_at + INTERVAL 720 HOURS
WHERE posted_at IS NOT NULL
"""
