WITH days AS (
    SELECT *, unnest(daily.dates) AS written, generate_subscripts(daily.dates, 1) AS i
    FROM archive_responses WHERE http_status = 200
)
SELECT latitude, longitude, CASE WHEN regexp_full_match(written, '\d{4}-\d\d-\d\d') THEN try_cast(written AS DATE) END AS archive_date, response_id,
    daily.temperature_2m_mean[i] AS temperature_celsius, daily.relative_humidity_2m_mean[i] AS humidity,
    daily.surface_pressure_mean[i] AS pressure_mb, daily.wind_speed_10m_max[i] AS wind_kph,
    daily.precipitation_sum[i] AS precip_mm, daily.cloud_cover_mean[i] AS cloud
FROM days
WHERE archive_date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY latitude, longitude, written ORDER BY response_id DESC, i DESC) = 1
