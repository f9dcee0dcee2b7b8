-- uses: feed_readings
WITH together AS (
    SELECT false AS is_new, * FROM observations
    UNION ALL
    SELECT true, * EXCLUDE (file_name) FROM feed_readings
)
SELECT coalesce(f.country, r.country) AS country, last_updated::DATE AS obs_date, count(*) AS readings,
    avg(temperature_celsius) AS temperature_celsius, avg(humidity) AS humidity, avg(pressure_mb) AS pressure_mb,
    avg(wind_kph) AS wind_kph, coalesce(sum(precip_mm), 0) AS precip_mm, avg(cloud) AS cloud, avg(uv_index) AS uv_index,
    any_value(latitude ORDER BY is_new, row_id) AS latitude, any_value(longitude ORDER BY is_new, row_id) AS longitude,
    count(*) FILTER (is_new) AS new_readings,
    CASE WHEN bool_and(is_new) THEN 'inserted' ELSE 'updated' END AS merge_action
FROM together r LEFT JOIN country_fixes f ON f.raw_name = r.country
WHERE r.country IS NOT NULL AND last_updated IS NOT NULL
GROUP BY 1, 2
HAVING bool_or(is_new)
