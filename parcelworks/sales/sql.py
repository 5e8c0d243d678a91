"""DuckDB reference queries that tests use to verify the sales reports."""

from parcelworks.sql_snippets import (
    ALLOWED_SUBTYPE_FILTER,
    DATE_FORMATS,
    NOT_LAND,
    VALUATIONS,
    date,
    detect_date_format,
    number,
    is_positive_finite,
    present,
    normalize_text,
    to_usd,
    with_parsed_date,
)


def built(source_sql: str, *, iso_dates: bool = False) -> str:
    """Return SQL that filters ``source_sql`` to homes and offices and adds ``parsed_date``."""
    filtered_sql = (
        f"SELECT * FROM ({source_sql}) WHERE {NOT_LAND} AND {ALLOWED_SUBTYPE_FILTER}"
    )
    if iso_dates:
        return f"SELECT *, {date('instance_date')} AS parsed_date FROM ({filtered_sql})"
    return with_parsed_date(filtered_sql)


def cleaned(built_sql: str) -> str:
    """Return SQL that cleans the sales from a ``built`` query and adds ``year``."""
    return f"""
        SELECT *, {number("actual_worth / actual_area")} AS worth_per_sqft,
            year(parsed_date)::INT AS year
        FROM (
            SELECT * REPLACE (
                strftime(parsed_date, '%m/%d/%Y') AS instance_date,
                {to_usd("actual_worth")} AS actual_worth,
                {number("actual_area")} AS actual_area,
                {normalize_text("coalesce(row_status_code, 'nan')")} AS row_status_code,
                {normalize_text("property_type_en")} AS property_type_en,
                {normalize_text("area_name_en")} AS area_name_en)
            FROM ({built_sql}))
        WHERE parsed_date IS NOT NULL AND actual_worth IS NOT NULL
            AND property_type_en IS NOT NULL AND area_name_en IS NOT NULL
    """


_BUILT_PROPERTIES = built(VALUATIONS)
_IS_INCOMPLETE = "row_status_code IN ('COMMITTED', 'ENTERED')"
SALES = cleaned(_BUILT_PROPERTIES)
PRICED_SALES = f"""
SELECT * FROM ({SALES}) WHERE {is_positive_finite("actual_worth")} AND {is_positive_finite("actual_area")}
"""

CLEAN_SALES = f"""
SELECT * EXCLUDE (parsed_date, year)
FROM ({cleaned(f"SELECT row_number() OVER (ORDER BY row_id) AS row_label, * FROM ({_BUILT_PROPERTIES})")})
"""

SALES_CATEGORY_COUNTS = f"""
SELECT stage, column_name, category, count(*) AS row_count
FROM (
    UNPIVOT (
        SELECT 'not_land' AS stage, property_type_en, property_sub_type_en
        FROM valuations WHERE {NOT_LAND}
        UNION ALL BY NAME
        SELECT 'kept_subtypes' AS stage, property_sub_type_en, row_status_code
        FROM valuations WHERE {NOT_LAND} AND {ALLOWED_SUBTYPE_FILTER})
    ON COLUMNS(* EXCLUDE (stage)) INTO NAME column_name VALUE category)
GROUP BY ALL
"""

INCOMPLETE_SALES = f"""
SELECT row_number() OVER (ORDER BY row_id) AS row_label,
    * EXCLUDE (parsed_date) REPLACE (strftime(parsed_date, '%m/%d/%Y') AS instance_date)
FROM ({_BUILT_PROPERTIES}) WHERE {_IS_INCOMPLETE}
"""

PREPARE_SALES = f"""
SELECT procedure_number, year, property_id, instance_date,
    {present("row_status_code")} AS row_status_code,
    {present("property_type_en")} AS property_type_en, property_sub_type_en,
    {present("area_name_en")} AS area_name_en, actual_worth, actual_area,
    {present("remarks")} AS remarks, worth_per_sqft
FROM ({SALES})
"""

AVG_PRICE_BY_YEAR_SUBTYPE = f"""
SELECT year, property_sub_type_en, avg(actual_worth) AS average_sales_price
FROM ({PREPARE_SALES}) GROUP BY ALL
"""

AVG_PRICE_BY_YEAR_AREA = f"""
SELECT year, area_name_en, avg(actual_worth) AS average_sales_price
FROM ({PREPARE_SALES}) GROUP BY ALL
"""

MIXED_DATE_REPAIR = f"""
SELECT row_id, {detect_date_format("instance_date")} AS layout, list_any_value(dates) AS parsed_date,
    list_unique(dates) > 1 AS ambiguous
FROM (
    SELECT *, [{", ".join(date("instance_date", fmt) for fmt in DATE_FORMATS)}] AS dates
    FROM valuations)
"""

SALES_REJECT_QUARANTINE = f"""
SELECT row_id, procedure_number, instance_date,
    CASE WHEN property_type_en = 'Land' THEN 'land'
        WHEN ({ALLOWED_SUBTYPE_FILTER}) IS NOT TRUE THEN 'subtype'
        WHEN instance_date IS NULL THEN 'missing_date'
        WHEN parsed_date IS NULL THEN 'bad_date'
        WHEN actual_worth IS NULL THEN 'missing_worth'
        WHEN property_type_en IS NULL THEN 'missing_type'
        WHEN area_name_en IS NULL THEN 'missing_area_name' END AS reason
FROM ({VALUATIONS}) LEFT JOIN (SELECT row_id, parsed_date FROM ({_BUILT_PROPERTIES})) USING (row_id)
WHERE row_id NOT IN (SELECT row_id FROM ({SALES}))
"""


def _column_profile_sql(col_name: str, is_text: bool) -> str:
    max_length_sql = "max(length(value))" if is_text else "NULL"
    return f"""
        SELECT '{col_name}' AS column_name, coalesce(sum(n), 0)::BIGINT AS row_count,
            coalesce(sum(n) FILTER (value IS NULL), 0)::BIGINT AS null_count,
            count(value) AS distinct_count,
            coalesce(max(n) FILTER (value IS NOT NULL), 0) AS top_count,
            {max_length_sql}::INT AS max_length
        FROM (SELECT {col_name} AS value, count(*) AS n FROM ({VALUATIONS}) GROUP BY ALL)
    """


_NUMERIC_COLUMNS = ("procedure_number", "property_id", "actual_worth", "actual_area")
_TEXT_COLUMNS = (
    "instance_date",
    "row_status_code",
    "property_type_en",
    "property_sub_type_en",
    "area_name_en",
    "remarks",
)
VALUATION_COLUMN_PROFILE = " UNION ALL ".join(
    _column_profile_sql(name, name in _TEXT_COLUMNS)
    for name in _NUMERIC_COLUMNS + _TEXT_COLUMNS
)

AREA_SPELLING_VARIANTS = f"""
SELECT area_name, count(*) AS row_count, count(DISTINCT raw) AS spellings,
    first(raw ORDER BY uses DESC, raw) AS commonest_spelling,
    count(*) FILTER (raw <> area_name) AS changed_rows
FROM (
    SELECT {normalize_text("area_name_en")} AS area_name, area_name_en AS raw,
        count(*) OVER (PARTITION BY area_name_en) AS uses
    FROM valuations WHERE area_name_en IS NOT NULL)
GROUP BY ALL
"""

REPEATED_VALUATIONS = f"""
SELECT procedure_number, count(*) AS copies,
    count(DISTINCT (property_id, actual_worth, actual_area, {", ".join(_TEXT_COLUMNS)})) AS versions,
    min(row_id) AS first_row_id, max(row_id) AS last_row_id,
    first(actual_worth ORDER BY row_id) AS first_worth,
    last(actual_worth ORDER BY row_id) AS last_worth
FROM ({VALUATIONS}) WHERE procedure_number IS NOT NULL
GROUP BY ALL HAVING copies > 1
"""

INCOMPLETE_SHARE_BY_YEAR = f"""
SELECT year(parsed_date)::INT AS year, count(*) AS valuations,
    count(*) FILTER ({_IS_INCOMPLETE}) AS incomplete, incomplete / count(*) AS incomplete_share,
    count(*) FILTER ({_IS_INCOMPLETE} AND actual_worth IS NULL) AS incomplete_without_worth
FROM ({_BUILT_PROPERTIES}) GROUP BY 1
"""

PRICE_CUBE = f"""
SELECT year, property_sub_type_en, area_name_en, count(*) AS sales,
    sum(actual_worth) AS total_worth, avg(actual_worth) AS average_sales_price,
    sum(actual_worth) FILTER (sized) / sum(actual_area) FILTER (sized) AS pooled_worth_per_sqft
FROM (SELECT *, {is_positive_finite("actual_worth")} AND {is_positive_finite("actual_area")} AS sized FROM ({SALES}))
GROUP BY CUBE (year, property_sub_type_en, area_name_en) HAVING sales > 0
"""

UNIT_PRICE_QUARTILES = f"""
SELECT year, area_name_en, property_sub_type_en, count(*) AS sales,
    quantile_cont(worth_per_sqft, 0.25) AS p25, quantile_cont(worth_per_sqft, 0.5) AS p50,
    quantile_cont(worth_per_sqft, 0.75) AS p75
FROM ({PRICED_SALES}) GROUP BY ALL
"""

TOP_SALES_BY_AREA_YEAR = f"""
SELECT area_name_en, year,
    row_number() OVER (PARTITION BY area_name_en, year ORDER BY actual_worth DESC, row_id)::INT
        AS place,
    row_id, property_sub_type_en, actual_worth
FROM ({SALES}) QUALIFY place <= 3
"""

PRICE_OUTLIERS = f"""
WITH centred AS (
    SELECT *, median(worth_per_sqft) OVER peers AS peer_median, count(*) OVER peers AS peer_count,
        abs(worth_per_sqft - peer_median) AS gap
    FROM ({PRICED_SALES}) WINDOW peers AS (PARTITION BY year, area_name_en, property_sub_type_en)
)
SELECT row_id, worth_per_sqft, peer_median,
    median(gap) OVER (PARTITION BY year, area_name_en, property_sub_type_en) AS peer_deviation,
    if(worth_per_sqft > peer_median, 'high', 'low') AS direction
FROM centred QUALIFY peer_count >= 5 AND gap > 5 * peer_deviation AND gap > 0.3 * peer_median
"""

SALE_VS_RECENT_COMPARABLES = f"""
SELECT row_id, count(*) OVER recent AS comparables,
    avg(worth_per_sqft) OVER recent AS comparable_worth_per_sqft,
    worth_per_sqft / comparable_worth_per_sqft AS price_ratio
FROM ({PRICED_SALES})
WINDOW recent AS (
    PARTITION BY area_name_en, property_sub_type_en ORDER BY parsed_date
    RANGE BETWEEN INTERVAL 180 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING)
"""

AREA_PRICE_GROWTH = f"""
WITH yearly AS (
    SELECT area_name_en, year, avg(actual_worth) AS average_sales_price
    FROM ({SALES}) WHERE {is_positive_finite("actual_worth")} GROUP BY ALL
), growth AS (
    SELECT now.*, now.average_sales_price / past.average_sales_price AS growth_factor
    FROM yearly AS now
    LEFT JOIN yearly AS past ON past.area_name_en = now.area_name_en AND past.year = now.year - 1
)
SELECT *, CASE WHEN growth_factor IS NOT NULL THEN rank() OVER fastest END AS growth_rank
FROM growth WINDOW fastest AS (PARTITION BY year ORDER BY round(growth_factor, 8) DESC NULLS LAST)
"""

ROLLING_AREA_PRICE = f"""
WITH sales AS (
    SELECT *, date_trunc('month', parsed_date)::DATE AS sold_in FROM ({PRICED_SALES})
), calendar AS (
    SELECT area_name_en, unnest(generate_series(low, high, INTERVAL 1 MONTH))::DATE AS month_start
    FROM (SELECT area_name_en, min(sold_in) AS low, max(sold_in) AS high FROM sales GROUP BY ALL)
)
SELECT calendar.*, count(*) FILTER (sold_in = month_start) AS month_sales,
    count(sold_in) AS trailing_sales, avg(worth_per_sqft) AS trailing_worth_per_sqft
FROM calendar LEFT JOIN sales ON sales.area_name_en = calendar.area_name_en
    AND sold_in BETWEEN month_start - INTERVAL 11 MONTHS AND month_start
GROUP BY ALL
"""

REPEAT_SALE_PAIRS = f"""
WITH daily AS (
    SELECT * FROM ({SALES}) WHERE property_id IS NOT NULL AND {is_positive_finite("actual_worth")}
    QUALIFY row_id = max(row_id) OVER (PARTITION BY property_id, parsed_date)
)
SELECT row_id, lag(row_id) OVER history AS previous_row_id, property_id,
    lag(parsed_date) OVER history AS previous_date, parsed_date AS sale_date,
    (sale_date - previous_date)::INT AS days_held,
    actual_worth / lag(actual_worth) OVER history AS price_ratio,
    CASE WHEN days_held >= 365 THEN pow(price_ratio, 365.25 / days_held) END AS annual_factor
FROM daily WINDOW history AS (PARTITION BY property_id ORDER BY parsed_date)
QUALIFY previous_row_id IS NOT NULL
"""

MIX_ADJUSTED_PRICE_INDEX = f"""
WITH strata AS (
    SELECT *, sum(sales) OVER (PARTITION BY stratum) AS weight,
        dense_rank() OVER (ORDER BY quarter_start) AS quarter_no
    FROM (
        SELECT (area_name_en, property_sub_type_en) AS stratum,
            date_trunc('quarter', parsed_date)::DATE AS quarter_start,
            median(worth_per_sqft) AS price, count(*) AS sales
        FROM ({PRICED_SALES}) GROUP BY ALL)
), links AS (
    SELECT now.quarter_start, count(past.price) AS shared_strata,
        coalesce(exp(sum(past.weight * ln(now.price / past.price)) / sum(past.weight)), 1)
            AS link_factor
    FROM strata AS now
    LEFT JOIN strata AS past ON past.stratum = now.stratum AND past.quarter_no = now.quarter_no - 1
    GROUP BY ALL
)
SELECT *, 100 * product(link_factor) OVER (ORDER BY quarter_start) AS price_index FROM links
"""
