-- uses: checked_requests, nearest_country, daily_lag_features, country_location_stats, flatten_archive_responses
WITH wanted AS (
    SELECT request_id, n.country, start_day, start_day - unnest(range(1, 31))::INT AS history_date,
        round_even(latitude, 2) AS latitude, round_even(longitude, 2) AS longitude
    FROM checked_requests JOIN nearest_country n USING (request_id) WHERE is_valid
), usual AS (
    SELECT country, list_value(*COLUMNS('^temp_mean_month_')) AS month_means FROM country_location_stats
), found AS (
    SELECT request_id, history_date, w.country,
        CASE WHEN count(d.obs_date) OVER request = 30 THEN 'internal'
             WHEN count(a.archive_date) OVER request = 30 THEN 'archive' ELSE 'defaults' END AS data_source,
        CASE data_source
            WHEN 'internal' THEN [d.temperature_celsius, d.humidity, d.pressure_mb, d.wind_kph, d.precip_mm, d.cloud, d.uv_index]
            WHEN 'archive' THEN [a.temperature_celsius, a.humidity, a.pressure_mb, a.wind_kph, a.precip_mm, a.cloud]
            ELSE [month_means[month(start_day)]] END AS v
    FROM wanted w JOIN usual USING (country)
    LEFT JOIN daily_lag_features d ON d.country = w.country AND d.obs_date = history_date
    LEFT JOIN flatten_archive_responses a ON (a.latitude, a.longitude, archive_date) = (w.latitude, w.longitude, history_date)
    WINDOW request AS (PARTITION BY request_id)
)
SELECT * EXCLUDE (v), coalesce(v[1], 20) AS temperature_celsius, coalesce(v[2], 50) AS humidity,
    coalesce(v[3], 1013) AS pressure_mb, coalesce(v[4], 10) AS wind_kph, coalesce(v[5], 0) AS precip_mm,
    coalesce(v[6], 50) AS cloud, coalesce(v[7], 5) AS uv_index
FROM found
