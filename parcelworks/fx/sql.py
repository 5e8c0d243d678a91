"""DuckDB SQL reference implementations of the exchange-rate reports, for comparison in tests."""

from parcelworks.sql_snippets import FX_SERIES_IDS, date, number, is_positive_finite

FX_DOWNLOAD_HEALTH = r"""
SELECT series_id, count(*) AS downloads, count(*) FILTER (usable IS NOT TRUE) AS failed,
    max(fetched_at) FILTER (usable) AS last_usable_at,
    last_usable_at IS DISTINCT FROM max(fetched_at) AS stale
FROM (
    SELECT *, string_split(regexp_split_to_array(content, '\r?\n')[1], ',') AS header,
        len(header) = 2 AND header[2] = series_id AS usable
    FROM fx_files)
GROUP BY series_id
"""

FX_SERIES_SCAN = rf"""
WITH files AS (
    SELECT *, [string_split(l, ',') FOR l IN regexp_split_to_array(content, '\r?\n')] AS lines
    FROM fx_files
), lines AS (
    SELECT series_id, file_id, unnest(lines[2:]) AS line FROM files
    WHERE len(lines[1]) = 2 AND lines[1][2] = series_id
), rates AS (
    SELECT series_id, file_id, {date("line[1]")} AS obs_date, TRY_CAST(line[2] AS DOUBLE) AS value
    FROM lines WHERE len(line) = 2 AND obs_date BETWEEN DATE '2010-01-01' AND DATE '2025-05-01'
)
SELECT series_id, if(file_id IS NULL, 'unavailable', 'ok') AS status, file_id, obs_date,
    CASE WHEN isfinite(value) THEN value END AS value
FROM (SELECT unnest(list_value{FX_SERIES_IDS}) AS series_id) LEFT JOIN rates USING (series_id)
"""

LATEST_QUOTES = f"""
SELECT series_id, obs_date, {number("value")} AS value, fetched_at FROM fx_observations
QUALIFY row_number() OVER (PARTITION BY series_id, obs_date ORDER BY fetched_at DESC) = 1
"""

ALIGNED_QUOTES = f"""
PIVOT (SELECT lower(series_id) AS code, * FROM ({LATEST_QUOTES}) WHERE series_id IN {FX_SERIES_IDS})
ON code IN {FX_SERIES_IDS.lower()} USING max(value) GROUP BY obs_date
"""

USD_RATES = f"""
SELECT obs_date, 3.673::DOUBLE AS usd_aed, 1 / exuseu AS usd_eur, 1 / exusuk AS usd_gbp,
    exjpus AS usd_jpy, excaus AS usd_cad, exszus AS usd_chf, 1 / exusal AS usd_aud,
    exinus AS usd_inr, exchus AS usd_cny
FROM ({ALIGNED_QUOTES}) WHERE obs_date BETWEEN DATE '2010-01-01' AND DATE '2025-05-01'
"""

FX_MONTHLY_PANEL = f"""
WITH observed AS (
    SELECT series_id, date_trunc('month', obs_date)::DATE AS seen, count(*) AS n, avg(value) AS rate
    FROM ({LATEST_QUOTES}) WHERE {is_positive_finite("value")} GROUP BY ALL
), calendar AS (
    SELECT series_id, unnest(generate_series(low, high, INTERVAL 1 MONTH))::DATE AS month_start
    FROM (SELECT series_id, min(seen) AS low, max(seen) AS high FROM observed GROUP BY ALL)
)
SELECT calendar.*, if(seen = month_start, n, 0) AS observations, rate,
    date_diff('month', seen, month_start)::INT AS months_stale
FROM calendar ASOF JOIN observed ON observed.series_id = calendar.series_id AND month_start >= seen
"""

FX_RISK_MEASURES = f"""
WITH changes AS (
    SELECT *, rate / lag(rate) OVER history AS change_factor,
        rate / max(rate) OVER history AS peak_ratio
    FROM ({FX_MONTHLY_PANEL}) WINDOW history AS (PARTITION BY series_id ORDER BY month_start)
)
SELECT series_id, month_start, change_factor,
    CASE WHEN count(change_factor) OVER recent = 12
        THEN stddev_samp(ln(change_factor)) OVER recent * sqrt(12) END AS volatility,
    peak_ratio
FROM changes WINDOW recent AS (PARTITION BY series_id ORDER BY month_start ROWS 11 PRECEDING)
"""

FX_REVISION_LOG = f"""
SELECT series_id, obs_date, fetched_at, lag(fetched_at) OVER downloads AS previous_fetched_at,
    lag(value) OVER downloads AS old_value, value AS new_value
FROM (SELECT DISTINCT * REPLACE ({number("value")} AS value) FROM fx_observations)
WINDOW downloads AS (PARTITION BY series_id, obs_date ORDER BY fetched_at)
QUALIFY previous_fetched_at IS NOT NULL AND old_value IS DISTINCT FROM new_value
"""
