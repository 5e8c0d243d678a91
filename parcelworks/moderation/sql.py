"""DuckDB SQL reference implementation of the moderation job, used to verify results in tests."""

from parcelworks.sql_snippets import LISTINGS

LISTING_TAKEDOWN = f"""
WITH postings AS (
    SELECT row_id, min(row_id) OVER (
        PARTITION BY address, rent, beds, baths, type, area_in_sqft, rent_per_sqft, rent_category,
            frequency, furnishing, purpose, location, city, latitude, longitude) AS advert_id
    FROM ({LISTINGS})
), deciding AS (
    SELECT advert_id, review_id, verdict FROM listing_reviews JOIN postings USING (row_id)
    WHERE verdict IN ('genuine', 'bait', 'mistyped')
    QUALIFY row_number() OVER (PARTITION BY advert_id ORDER BY reviewed_at DESC, review_id DESC) = 1
)
SELECT row_id, advert_id, review_id, verdict, coalesce(verdict <> 'genuine', false) AS taken_down
FROM postings LEFT JOIN deciding USING (advert_id)
"""
