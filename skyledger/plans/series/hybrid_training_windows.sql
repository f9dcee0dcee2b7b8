-- uses: resample_daily_gap_fill
SELECT country, obs_date AS window_start, lead(obs_date, 14) OVER days AS target_start,
    dense_rank() OVER (ORDER BY country) - 1 AS country_id,
    list([humidity, pressure_mb, wind_kph, cloud, precip_mm, uv_index, visibility_km, gust_kph, wind_degree,
          air_quality_ozone, air_quality_pm2_5, month_sin, month_cos])
        OVER (days ROWS BETWEEN CURRENT ROW AND 13 FOLLOWING) AS inputs,
    [latitude, longitude, abs_latitude, hemisphere_encoded] AS statics,
    list(temperature_celsius) OVER (days ROWS BETWEEN 14 FOLLOWING AND 20 FOLLOWING) AS targets
FROM resample_daily_gap_fill
WINDOW days AS (PARTITION BY country ORDER BY obs_date)
QUALIFY lead(obs_date, 20) OVER days IS NOT NULL
