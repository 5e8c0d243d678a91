"""DuckDB SQL reference implementations of the market reports, used to verify results in tests."""

from parcelworks.fx.sql import USD_RATES
from parcelworks.rentals.sql import CITY_RENTALS, CLEAN_RENTALS
from parcelworks.sales.sql import (
    MIX_ADJUSTED_PRICE_INDEX,
    PRICED_SALES,
    REPEAT_SALE_PAIRS,
    SALES,
)
from parcelworks.sources.sql import RENT_INDEX_SCAN
from parcelworks.sql_snippets import date, is_positive_finite, normalize_text, to_usd

_CURRENCY_CODES = ("aed", "eur", "gbp", "jpy", "cad", "chf", "aud", "inr", "cny")
_RATES = f"""
SELECT obs_date, upper(name[5:]) AS currency, rate
FROM (UNPIVOT ({USD_RATES}) ON COLUMNS('usd_') INTO NAME name VALUE rate)
WHERE {is_positive_finite("rate")}
"""
_RESIDENTIAL_SALES = f"""
SELECT *, if(property_sub_type_en = 'Flat', 'apartments', 'villas') AS segment FROM ({SALES})
WHERE property_sub_type_en IN ('Flat', 'Villa') AND {is_positive_finite("actual_worth")}
"""
_LISTING_SEGMENT = f"""
CASE {normalize_text("type")} WHEN 'Apartment' THEN 'apartments' WHEN 'Villa' THEN 'villas' END
"""


def _converted_worth_sql(code: str) -> str:
    latest_rate = f"arg_max(rate, obs_date) FILTER (currency = '{code.upper()}')"
    return f"any_value(actual_worth) * {latest_rate} AS worth_{code}"


SALES_IN_BUYER_CURRENCIES = f"""
SELECT row_id, parsed_date AS sale_date, {", ".join(map(_converted_worth_sql, _CURRENCY_CODES))}
FROM ({SALES}) LEFT JOIN ({_RATES}) ON obs_date <= parsed_date
GROUP BY ALL
"""

AREA_PRICE_FX_CORRELATION = f"""
WITH prices AS (
    SELECT area_name_en, date_trunc('month', parsed_date)::DATE AS obs_date,
        avg(worth_per_sqft) AS price
    FROM ({PRICED_SALES}) GROUP BY ALL
), levels AS (
    SELECT * FROM prices JOIN ({_RATES}) USING (obs_date) WHERE currency <> 'AED'
), changes AS (
    SELECT now.area_name_en, now.currency,
        ln(now.price / past.price) AS x, ln(now.rate / past.rate) AS y
    FROM levels AS now JOIN levels AS past ON past.area_name_en = now.area_name_en
        AND past.currency = now.currency AND past.obs_date = now.obs_date - INTERVAL 12 MONTHS
)
SELECT area_name_en, currency, count(*) AS months,
    CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS correlation
FROM changes GROUP BY ALL HAVING months >= 12
"""

FOREIGN_BUYER_TOTAL_RETURN = f"""
WITH levels AS (
    SELECT *
    FROM (SELECT segment, year, avg(actual_worth) AS price FROM ({_RESIDENTIAL_SALES}) GROUP BY ALL)
    JOIN (
        SELECT currency, year(obs_date)::INT AS year, avg(rate) AS rate FROM ({_RATES}) GROUP BY ALL
    ) USING (year)
), rents AS (
    SELECT segment, year(month_start) AS year, avg(annual_rent_aed) / 3.67::DOUBLE AS rent
    FROM ({RENT_INDEX_SCAN}) WHERE annual_rent_aed > 0 GROUP BY ALL
)
SELECT now.segment, now.year, now.currency, now.price / past.price AS price_factor,
    rent / past.price AS income_yield, now.rate / past.rate AS fx_factor,
    (price_factor + income_yield) * fx_factor AS total_factor
FROM levels AS now
JOIN levels AS past
    ON past.segment = now.segment AND past.currency = now.currency AND past.year = now.year - 1
JOIN rents ON rents.segment = now.segment AND rents.year = now.year
"""

GROSS_RENTAL_YIELD = f"""
WITH sold AS (
    SELECT area_name_en AS area_name,
        CASE property_sub_type_en WHEN 'Flat' THEN 'apartments' WHEN 'Villa' THEN 'villas' END
            AS segment,
        year, count(*) AS sales, median(worth_per_sqft) AS median_worth_per_sqft
    FROM ({PRICED_SALES}) GROUP BY ALL
), offered AS (
    SELECT location AS area_name, {_LISTING_SEGMENT} AS segment,
        year({date("posted_date")})::INT AS year,
        count(*) AS listings, median(rent_per_sqft) AS median_rent_per_sqft
    FROM ({CLEAN_RENTALS}) JOIN (SELECT row_id, posted_date FROM rental_listings) USING (row_id)
    WHERE {is_positive_finite("rent_per_sqft")} GROUP BY 1, 2, 3
)
SELECT area_name, segment, year, sales, listings, median_worth_per_sqft, median_rent_per_sqft,
    median_rent_per_sqft / median_worth_per_sqft AS gross_yield
FROM sold JOIN offered USING (area_name, segment, year)
"""

PRICE_TO_RENT_BY_MONTH = f"""
SELECT prices.*,
    CASE WHEN annual_rent_aed > 0 THEN annual_rent_aed / 3.67::DOUBLE END AS annual_rent,
    average_sales_price / annual_rent AS price_to_rent
FROM (
    SELECT segment, date_trunc('month', parsed_date)::DATE AS month_start, count(*) AS sales,
        avg(actual_worth) AS average_sales_price
    FROM ({_RESIDENTIAL_SALES}) GROUP BY ALL) AS prices
LEFT JOIN ({RENT_INDEX_SCAN}) USING (segment, month_start)
"""

RENTS_REBASED_TO_INDEX = f"""
WITH levels AS (
    SELECT *, arg_max(monthly_rent_aed, month_start) OVER (PARTITION BY segment) AS latest
    FROM ({RENT_INDEX_SCAN}) WHERE monthly_rent_aed > 0
), postings AS (
    SELECT row_id, {_LISTING_SEGMENT} AS segment, {date("posted_date")} AS posted,
        {to_usd("rent")} AS rent_usd
    FROM rental_listings WHERE (city = 'Dubai' OR city IS NULL) AND {is_positive_finite("rent")}
)
SELECT row_id, postings.segment, month_start AS index_month, rent_usd,
    rent_usd * latest / monthly_rent_aed AS rebased_rent_usd
FROM postings ASOF LEFT JOIN levels ON levels.segment = postings.segment AND posted >= month_start
WHERE postings.segment IS NOT NULL AND posted IS NOT NULL
"""

BUY_TO_LET_SCREEN = f"""
WITH quarters AS MATERIALIZED ({MIX_ADJUSTED_PRICE_INDEX}), latest AS (
    FROM ({PRICED_SALES}) WHERE property_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY property_id ORDER BY parsed_date DESC, row_id DESC) = 1
), homes AS MATERIALIZED (
    SELECT property_id, row_id, area_name_en, actual_area,
        if(property_sub_type_en = 'Flat', 'Apartment', 'Villa') AS kind,
        actual_worth * (SELECT arg_max(price_index, quarter_start) FROM quarters) / price_index
            AS current_worth
    FROM latest JOIN quarters ON quarter_start = date_trunc('quarter', parsed_date)
    WHERE property_sub_type_en IN ('Flat', 'Villa')
), offers AS MATERIALIZED (
    SELECT {normalize_text("location")} AS place, {normalize_text("type")} AS kind, area_in_sqft::DOUBLE AS size, rent
    FROM ({CITY_RENTALS}) WHERE {is_positive_finite("rent")}
)
SELECT property_id, row_id, current_worth, count(rent) AS comparables,
    count(*) FILTER (rent >= 25000) AS comparables_above_floor, avg(rent) AS expected_rent,
    avg(rent) / current_worth AS gross_yield
FROM homes LEFT JOIN offers ON place = area_name_en AND offers.kind = homes.kind
    AND size BETWEEN 0.8::DOUBLE * actual_area AND 1.2::DOUBLE * actual_area
GROUP BY property_id, row_id, current_worth
"""

HOLDING_CASH_FLOWS = f"""
WITH holdings AS (
    SELECT pair.row_id, bought.segment, month_start AS first_month, average_sales_price,
        date_diff('month', previous_date, sale_date) AS months,
        bought.actual_worth AS paid, sold.actual_worth AS received
    FROM ({REPEAT_SALE_PAIRS}) AS pair
    JOIN ({_RESIDENTIAL_SALES}) AS bought ON bought.row_id = previous_row_id
    JOIN ({SALES}) AS sold ON sold.row_id = pair.row_id
    JOIN ({PRICE_TO_RENT_BY_MONTH}) AS prices
        ON prices.segment = bought.segment AND month_start = date_trunc('month', previous_date)
    WHERE months > 0
), calendar AS (
    SELECT *, (first_month + to_months(month_no::INT))::DATE AS due
    FROM (SELECT *, unnest(range(months + 1)) AS month_no FROM holdings)
)
SELECT row_id, month_no,
    if(month_no = 0, 0, coalesce(monthly_rent_aed, 0)) / 3.67::DOUBLE * paid / average_sales_price
        AS rent,
    rent + CASE month_no WHEN 0 THEN -paid WHEN months THEN received ELSE 0 END AS cash_flow
FROM calendar ASOF LEFT JOIN (FROM ({RENT_INDEX_SCAN}) WHERE monthly_rent_aed > 0) AS levels
    ON levels.segment = calendar.segment AND due >= month_start
"""
