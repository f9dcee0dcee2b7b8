-- uses: fixed_readings
SELECT country, last_updated::DATE AS obs_date, count(*) AS readings,
    avg(temperature_celsius) AS temperature_celsius, avg(humidity) AS humidity, avg(pressure_mb) AS pressure_mb,
    avg(wind_kph) AS wind_kph, coalesce(sum(precip_mm), 0) AS precip_mm, avg(cloud) AS cloud, avg(uv_index) AS uv_index,
    any_value(latitude ORDER BY row_id) AS latitude, any_value(longitude ORDER BY row_id) AS longitude
FROM fixed_readings
WHERE country IS NOT NULL AND last_updated IS NOT NULL
GROUP BY ALL
