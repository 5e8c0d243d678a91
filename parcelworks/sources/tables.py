"""Declared schemas for the property market input tables."""

_VALUATION_FIELDS = (
    "procedure_number bigint, property_id bigint, instance_date string, row_status_code string, "
    "property_type_en string, property_sub_type_en string, area_name_en string, "
    "actual_worth double, actual_area double"
)
VALUATION_RECORD_SCHEMA = f"{_VALUATION_FIELDS}, remarks string"
LISTING_RECORD_SCHEMA = (
    "address string, rent double, beds bigint, baths bigint, type string, area_in_sqft double, "
    "rent_per_sqft double, rent_category string, frequency string, furnishing string, "
    "purpose string, posted_date string, age_of_listing_in_days bigint, location string, "
    "city string, latitude double, longitude double"
)
RENT_INDEX_RECORD_SCHEMA = (
    "date string, year int, month string, "
    "average_monthly_rent_aed bigint, average_annual_rent_aed bigint"
)

SCHEMAS = {
    "valuations": f"row_id bigint, {VALUATION_RECORD_SCHEMA}",
    "valuation_changes": (
        f"change_id bigint, changed_at timestamp_ntz, change_type string, {_VALUATION_FIELDS}"
    ),
    "rental_listings": f"row_id bigint, {LISTING_RECORD_SCHEMA}",
    "fx_observations": "series_id string, obs_date date, value double, fetched_at timestamp_ntz",
    "listing_reviews": "review_id bigint, row_id bigint, reviewed_at timestamp_ntz, verdict string",
}
