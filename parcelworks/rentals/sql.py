"""DuckDB SQL reference queries for the rental reports, used for comparison in tests."""

from parcelworks.sql_snippets import (
    LISTINGS,
    date,
    null_counts,
    is_positive_finite,
    normalize_text,
    to_usd,
)

_TEXT_COLUMNS = (
    "type",
    "furnishing",
    "purpose",
    "location",
    "city",
    "frequency",
    "rent_category",
)
_HAS_VALID_COORDINATES = """(
    latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
    AND NOT (latitude = 0 AND longitude = 0))"""


def in_city(listings_sql: str) -> str:
    """Build a query for listings whose city is Dubai or null, with rents converted to USD."""
    return f"""
        SELECT * EXCLUDE (posted_date, age_of_listing_in_days)
            REPLACE ({to_usd("rent")} AS rent, {to_usd("rent_per_sqft")} AS rent_per_sqft)
        FROM ({listings_sql}) WHERE city = 'Dubai' OR city IS NULL
    """


def distinct(rentals_sql: str) -> str:
    return f"""
        SELECT min(row_id) AS row_id, * EXCLUDE (row_id) FROM ({rentals_sql})
        WHERE rent >= 25000 GROUP BY ALL
    """


def cleaned(rentals_sql: str) -> str:
    """Build a query that cleans the output of ``in_city`` and assigns row labels."""
    return f"""
        SELECT row_number() OVER (ORDER BY rent, row_id) AS row_label,
            * REPLACE ({", ".join(f"{normalize_text(name)} AS {name}" for name in _TEXT_COLUMNS)}),
            rent / if(beds = 0, 1, beds) AS rent_per_bed,
            rent / if(baths = 0, 1, baths) AS rent_per_bath
        FROM ({distinct(rentals_sql)}) WHERE latitude IS NOT NULL AND longitude IS NOT NULL
    """


CITY_RENTALS = in_city(LISTINGS)
CLEAN_RENTALS = f"{cleaned(CITY_RENTALS)} ORDER BY row_label"
RENTALS_ABOVE_FLOOR = (
    f"SELECT * FROM ({CITY_RENTALS}) WHERE rent >= 25000 ORDER BY rent, row_id"
)
AVERAGE_RENT = f"SELECT avg(rent) AS average_rent_per_year FROM ({CITY_RENTALS})"
RENTAL_NULL_COUNTS = null_counts(
    f"SELECT * EXCLUDE (row_id) FROM ({distinct(CITY_RENTALS)})"
)

RENT_SUMMARY_BY_CITY = f"""
SELECT city, count(*) AS num_listings, round(avg(rent)) AS avg_rent,
    round(avg(rent_per_sqft), 2) AS avg_rent_psf, min(rent) AS min_rent, max(rent) AS max_rent
FROM ({CITY_RENTALS}) GROUP BY ALL
"""

LOWEST_RENT_LEVELS = f"""
SELECT *, count(*) OVER (PARTITION BY rent) AS count FROM ({CITY_RENTALS})
QUALIFY row_id = min(row_id) OVER (PARTITION BY rent)
ORDER BY rent NULLS FIRST LIMIT 30
"""

RENTAL_SQL_SEARCH = f"""
SELECT row_id, address, location, beds, rent FROM ({CITY_RENTALS})
WHERE rent BETWEEN 20000 AND 60000 AND beds >= 2 AND location LIKE '%''s%'
"""

RENTAL_CLEANING_FUNNEL = f"""
SELECT *, coalesce(lag(rows_left) OVER (ORDER BY stage_no) - rows_left, 0) AS rows_removed
FROM (
    SELECT 1 AS stage_no, 'raw' AS stage, count(*) AS rows_left FROM rental_listings
    UNION ALL SELECT 2, 'city', count(*) FROM ({CITY_RENTALS})
    UNION ALL SELECT 3, 'floor', count(*) FROM ({RENTALS_ABOVE_FLOOR})
    UNION ALL SELECT 4, 'distinct', count(*) FROM ({distinct(CITY_RENTALS)})
    UNION ALL SELECT 5, 'located', count(*) FROM ({CLEAN_RENTALS}))
"""

LISTING_RULE_VIOLATIONS = f"""
SELECT row_id, rule
FROM (
    UNPIVOT (
        SELECT row_id,
            coalesce(rent <= 0, true) AS no_rent,
            coalesce(area_in_sqft <= 0, true) AS no_size,
            {is_positive_finite("rent")} AND {is_positive_finite("area_in_sqft")}
                AND abs(rent_per_sqft - rent / area_in_sqft) > 0.01 AS rate_mismatch,
            latitude IS NULL OR longitude IS NULL AS no_position,
            NOT no_position AND NOT {_HAS_VALID_COORDINATES} AS bad_position,
            {date("posted_date")} IS NULL AS bad_date,
            age_of_listing_in_days < 0 AS negative_age
        FROM ({LISTINGS}))
    ON COLUMNS(* EXCLUDE (row_id)) INTO NAME rule VALUE broken)
WHERE broken
"""

RENT_FLOOR_BANDS = f"""
SELECT band_start, count(rent) FILTER (rent < band_start + 5000 OR band_start = 200000) AS listings,
    count(rent) AS listings_kept, avg(rent) AS avg_rent_kept
FROM generate_series(0, 200000, 5000) AS bands(band_start)
LEFT JOIN (SELECT rent FROM ({CITY_RENTALS}) WHERE isfinite(rent)) ON rent >= band_start
GROUP BY band_start
"""

RENT_BENCHMARKS = f"""
SELECT location, type, beds, count(*) AS listings,
    (quantile_disc(rent, 0.5) - quantile_disc(-rent, 0.5)) / 2 AS median_rent,
    avg(rent_per_sqft) AS avg_rent_per_sqft, avg(rent_per_bed) AS avg_rent_per_bed,
    avg(rent_per_bath) AS avg_rent_per_bath
FROM ({CLEAN_RENTALS}) GROUP BY ALL
"""

RENT_PERCENTILE_RANKS = f"""
SELECT row_id, below / total AS market_share_below, (1 + 10 * below // total)::INT AS market_decile,
    peers, peers_below / peers AS peer_share_below
FROM (
    SELECT row_id, rank() OVER (ORDER BY rent) - 1 AS below, count(*) OVER () AS total,
        rank() OVER (PARTITION BY location, beds ORDER BY rent) - 1 AS peers_below,
        count(*) OVER (PARTITION BY location, beds) AS peers
    FROM ({CLEAN_RENTALS}))
"""

FURNISHING_PREMIUM = f"""
WITH kinds AS (
    SELECT location, type, beds, furnishing, count(*) AS n, avg(rent) AS rent
    FROM ({CLEAN_RENTALS}) WHERE isfinite(rent) GROUP BY ALL
)
SELECT location, count(*) AS matched_cells, sum(f.n)::BIGINT AS furnished,
    sum(u.n)::BIGINT AS unfurnished, sum(f.n * (f.rent / u.rent)) / sum(f.n) AS premium_factor
FROM kinds AS f JOIN kinds AS u USING (location, type, beds)
WHERE f.furnishing = 'Furnished' AND u.furnishing = 'Unfurnished'
GROUP BY ALL
"""

RENT_MAP_GRID = f"""
SELECT cells_per_degree, cell_y, cell_x, count(*) AS listings, avg(rent) AS avg_rent,
    any_value(type ORDER BY uses DESC, type) AS commonest_type
FROM (
    SELECT *, floor(latitude * cells_per_degree)::INT AS cell_y,
        floor(longitude * cells_per_degree)::INT AS cell_x,
        count(*) OVER (PARTITION BY cells_per_degree, cell_y, cell_x, type) AS uses
    FROM (
        SELECT *, unnest([16, 128, 1024]) AS cells_per_degree
        FROM ({CLEAN_RENTALS}) WHERE {_HAS_VALID_COORDINATES}))
GROUP BY ALL
"""

RENTAL_HOTSPOTS = f"""
WITH RECURSIVE dense AS MATERIALIZED (
    SELECT floor(latitude * 256) AS y, floor(longitude * 256) AS x, min(row_id) AS id,
        count(*) AS n, sum(rent) AS rents
    FROM ({CLEAN_RENTALS}) WHERE {_HAS_VALID_COORDINATES} GROUP BY ALL HAVING n >= 5
), reach AS (
    SELECT y, x, id AS origin FROM dense
    UNION
    SELECT dense.y, dense.x, origin
    FROM reach JOIN dense ON dense.y BETWEEN reach.y - 1 AND reach.y + 1
        AND dense.x BETWEEN reach.x - 1 AND reach.x + 1 AND origin < dense.id
)
SELECT hotspot_id, count(*) AS cells, sum(n)::BIGINT AS listings, sum(rents) / sum(n) AS avg_rent
FROM dense JOIN (SELECT y, x, min(origin) AS hotspot_id FROM reach GROUP BY ALL) USING (y, x)
GROUP BY ALL
"""

NEAREST_COMPARABLE_RENTALS = f"""
WITH homes AS (
    SELECT row_id, type, beds, rent, radians(latitude) AS y, radians(longitude) AS x
    FROM ({CLEAN_RENTALS}) WHERE {_HAS_VALID_COORDINATES}
), pairs AS (
    SELECT a.row_id, b.row_id AS comparable_row_id,
        round(2 * 6371000 * asin(least(1, sqrt(
            sin((a.y - b.y) / 2) ** 2 + cos(a.y) * cos(b.y) * sin((a.x - b.x) / 2) ** 2
        ))))::INT AS distance_m,
        b.rent AS comparable_rent
    FROM homes AS a JOIN homes AS b USING (type, beds) WHERE a.row_id <> b.row_id
)
SELECT row_id,
    row_number() OVER (PARTITION BY row_id ORDER BY distance_m, comparable_row_id)::INT AS place,
    * EXCLUDE (row_id)
FROM pairs WHERE distance_m <= 2000 QUALIFY place <= 5
"""

FILL_MISSING_COORDINATES = f"""
WITH named AS (
    SELECT row_id, latitude, longitude, nullif({normalize_text("address")}, '') AS address,
        nullif({normalize_text("location")}, '') AS location
    FROM ({LISTINGS})
), by_address AS (
    SELECT address, median(latitude) AS y, median(longitude) AS x
    FROM named WHERE {_HAS_VALID_COORDINATES} GROUP BY ALL
), by_location AS (
    SELECT location, median(latitude) AS y, median(longitude) AS x
    FROM named WHERE {_HAS_VALID_COORDINATES} GROUP BY ALL
)
SELECT row_id,
    CASE WHEN a.y IS NOT NULL THEN 'address' WHEN l.y IS NOT NULL THEN 'location' ELSE 'none' END
        AS filled_from,
    coalesce(a.y, l.y) AS latitude, coalesce(a.x, l.x) AS longitude
FROM named LEFT JOIN by_address AS a USING (address) LEFT JOIN by_location AS l USING (location)
WHERE named.latitude IS NULL OR named.longitude IS NULL
"""

_POSTINGS = f"""
SELECT *, {date("posted_date")} AS posted, posted + age_of_listing_in_days::INT AS ended
FROM (SELECT * FROM ({LISTINGS}) WHERE age_of_listing_in_days BETWEEN 0 AND 3650)
WHERE posted IS NOT NULL
"""

RELISTING_SPELLS = f"""
WITH postings AS (
    SELECT *, ({normalize_text("address")}, beds, area_in_sqft) AS home FROM ({_POSTINGS})
    WHERE {normalize_text("address")} <> '' AND beds IS NOT NULL AND {is_positive_finite("area_in_sqft")}
), gaps AS (
    SELECT *, posted - max(ended) OVER (
        PARTITION BY home ORDER BY posted, row_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS gap
    FROM postings
), spells AS (
    SELECT *, count(*) FILTER (gap > 14) OVER (PARTITION BY home ORDER BY posted, row_id) AS spell
    FROM gaps
)
SELECT first(row_id ORDER BY posted, row_id) AS first_row_id, min(posted) AS start_date,
    max(ended) AS end_date, count(*) AS postings,
    first(rent ORDER BY posted, row_id) AS first_rent,
    last(rent ORDER BY posted, row_id) AS last_rent
FROM spells GROUP BY home, spell
"""

DAILY_ACTIVE_LISTINGS = f"""
SELECT city, type, active_date, count(*) AS active_listings,
    count(*) FILTER (active_date = posted) AS new_listings,
    avg({to_usd("rent")}) FILTER ({is_positive_finite("rent")}) AS avg_rent
FROM (
    SELECT *, unnest(generate_series(posted, ended, INTERVAL 1 DAY))::DATE AS active_date
    FROM (
        SELECT {normalize_text("city")} AS city, {normalize_text("type")} AS type, rent, posted, ended
        FROM ({_POSTINGS})))
GROUP BY ALL
"""

SAME_UNIT_CLUSTERS = f"""
WITH RECURSIVE homes AS MATERIALIZED (
    SELECT row_id, beds, area_in_sqft AS size, nullif({normalize_text("address")}, '') AS address,
        CASE WHEN {_HAS_VALID_COORDINATES} THEN latitude END AS latitude, longitude
    FROM rental_listings WHERE {is_positive_finite("area_in_sqft")}
), links AS MATERIALIZED (
    SELECT a.row_id, b.row_id AS other
    FROM homes AS a JOIN homes AS b USING (beds, address) WHERE abs(a.size - b.size) <= 5
    UNION
    SELECT a.row_id, b.row_id
    FROM homes AS a JOIN homes AS b USING (beds, latitude, longitude)
    WHERE abs(a.size - b.size) <= 5
), reach AS (
    SELECT row_id, row_id AS origin FROM rental_listings
    UNION
    SELECT other, origin FROM reach JOIN links USING (row_id) WHERE origin < other
)
SELECT *, count(*) OVER (PARTITION BY cluster_id) AS cluster_size
FROM (SELECT row_id, min(origin) AS cluster_id FROM reach GROUP BY ALL)
"""
