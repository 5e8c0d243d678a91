"""DuckDB reference queries that tests use to verify the individual steps."""

from parcelworks.fx.sql import ALIGNED_QUOTES
from parcelworks.sources.sql import csv_round_trip_columns
from parcelworks.sources.tables import LISTING_RECORD_SCHEMA, VALUATION_RECORD_SCHEMA
from parcelworks.sql_snippets import (
    ALLOWED_SUBTYPE_FILTER,
    LISTINGS,
    NOT_LAND,
    FX_SERIES_IDS,
    VALUATIONS,
    date,
    null_counts,
    number,
    strip,
    title,
    with_parsed_date,
)

VALUATIONS_NOT_LAND = f"SELECT * FROM valuations WHERE {NOT_LAND}"
VALUATIONS_OF_KEPT_SUBTYPES = f"SELECT * FROM valuations WHERE {ALLOWED_SUBTYPE_FILTER}"
LISTINGS_IN_USD = f"""
SELECT * REPLACE (rent / 3.67::DOUBLE AS rent, rent_per_sqft / 3.67::DOUBLE AS rent_per_sqft)
FROM ({LISTINGS})
"""
LISTINGS_FROM_FLOOR = f"SELECT * FROM ({LISTINGS_IN_USD}) WHERE rent >= 25000"
LISTINGS_NOT_ELSEWHERE = (
    "SELECT * FROM rental_listings WHERE city = 'Dubai' OR city IS NULL"
)
OBSERVATIONS_IN_RANGE = """
SELECT * FROM fx_observations WHERE obs_date BETWEEN DATE '2010-01-01' AND DATE '2025-05-01'
"""
VALUATIONS_WITH_REQUIRED_VALUES = """
SELECT * FROM valuations
WHERE instance_date IS NOT NULL AND NOT isnan(actual_worth)
    AND property_type_en IS NOT NULL AND area_name_en IS NOT NULL
"""
LISTINGS_WITHOUT_POSTING_COLUMNS = """
SELECT * EXCLUDE (posted_date, age_of_listing_in_days) FROM rental_listings
"""
OBSERVATIONS_BY_DATE = "SELECT obs_date, series_id, value FROM fx_observations"
VALUATIONS_WITH_YEAR = f"""
SELECT row_id, year({date("instance_date")})::INT AS year, * EXCLUDE (row_id) FROM valuations
"""
SERIES_SIDE_BY_SIDE = ALIGNED_QUOTES
SERIES_BY_CURRENCY = f"""
SELECT obs_date, exuseu AS eur_quote, exusuk AS gbp_quote, exjpus AS jpy_quote, excaus AS cad_quote,
    exszus AS chf_quote, exusal AS aud_quote, exinus AS inr_quote, exchus AS cny_quote
FROM ({SERIES_SIDE_BY_SIDE})
"""
SERIES_WITH_PEG = f"SELECT *, 3.673::DOUBLE AS aed_quote FROM ({SERIES_BY_CURRENCY})"
STATUS_COUNTS = """
SELECT row_status_code, count(*) AS row_count FROM valuations
WHERE row_status_code IS NOT NULL GROUP BY ALL
"""
LISTING_PER_RENT = f"""
SELECT *, count(*) OVER (PARTITION BY rent) AS count FROM ({LISTINGS})
QUALIFY row_id = min(row_id) OVER (PARTITION BY rent)
"""
DISTINCT_POSTINGS = f"""
SELECT min(row_id) AS row_id, * EXCLUDE (row_id) FROM ({LISTINGS}) GROUP BY ALL
"""
VALUATION_NULL_COUNTS = null_counts(VALUATIONS)
VALUATION_COUNT = "SELECT count(*) AS row_count FROM valuations"
NUMBERED_VALUATIONS = (
    "SELECT row_number() OVER (ORDER BY row_id) AS row_label, * FROM valuations"
)
LISTINGS_BY_RENT = (
    f"SELECT * FROM ({LISTINGS_IN_USD}) ORDER BY rent NULLS FIRST, row_id"
)
CHEAPEST_LISTINGS = f"{LISTINGS_BY_RENT} LIMIT 30"

STATUSES_AS_TEXT = """
SELECT row_id, row_status_code, coalesce(row_status_code, 'nan') AS status_text FROM valuations
"""
STRIPPED_AREA_NAMES = f"""
SELECT row_id, area_name_en, {strip("area_name_en")} AS stripped FROM valuations
"""
TITLE_CASED_ADDRESSES = (
    f"SELECT row_id, address, {title('address')} AS titled FROM rental_listings"
)
VALUATION_DATES = with_parsed_date("SELECT row_id, instance_date FROM valuations")
PADDED_VALUATION_DATES = f"""
SELECT *, strftime(parsed_date, '%m/%d/%Y') AS padded FROM ({VALUATION_DATES})
"""
VALUATION_YEARS = f"SELECT *, year(parsed_date)::INT AS year FROM ({VALUATION_DATES})"
SHORT_OBSERVATION_DATES = """
SELECT series_id, obs_date, strftime(obs_date, '%-m/%-d/%y') AS short FROM fx_observations
"""
OBSERVATION_MONTHS = (
    "SELECT series_id, obs_date, monthname(obs_date) AS month FROM fx_observations"
)
WORTH_PER_AREA = f"""
SELECT row_id, actual_worth, actual_area, {number("actual_worth / actual_area")} AS worth_per_sqft
FROM valuations
"""
BEDROOMS_COUNTED = (
    "SELECT row_id, beds, if(beds = 0, 1, beds) AS beds_counted FROM rental_listings"
)
RENT_PER_ROOM = f"""
SELECT row_id, rent,
    rent / if(beds = 0, 1, beds) AS rent_per_bed, rent / if(baths = 0, 1, baths) AS rent_per_bath
FROM (SELECT * REPLACE ({number("rent")} AS rent) FROM rental_listings)
"""
QUOTES_PER_DOLLAR = f"""
SELECT series_id, obs_date,
    if(series_id IN ('EXUSEU', 'EXUSUK', 'EXUSAL'), 1 / quote, quote) AS value, fetched_at, quote
FROM (SELECT *, {number("value")} AS quote FROM fx_observations WHERE series_id IN {FX_SERIES_IDS})
"""
WHOLE_RATES = f"""
SELECT *, round(rent_per_sqft) AS rounded
FROM (SELECT row_id, {number("rent_per_sqft")} AS rent_per_sqft FROM rental_listings)
"""

LABELLED_VALUATIONS_CSV = f"""
SELECT row_number() OVER (ORDER BY row_id) AS row_label, {csv_round_trip_columns(VALUATION_RECORD_SCHEMA)}
FROM valuations
"""
LISTINGS_CSV = f"SELECT row_id, {csv_round_trip_columns(LISTING_RECORD_SCHEMA)} FROM rental_listings"
LISTINGS_TABLE = "SELECT * FROM rental_listings"
DROPPED_LISTINGS_TABLE = """
SELECT count(*) AS row_count, false AS table_exists, 0::BIGINT AS files_left FROM rental_listings
"""
LISTINGS_BY_SQL = (
    "SELECT city, type, count(*) AS listings FROM rental_listings GROUP BY ALL"
)
OTHER_CITIES_BY_SQL = "SELECT row_id, city FROM rental_listings WHERE city <> 'Dubai'"
