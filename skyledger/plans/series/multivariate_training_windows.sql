-- uses: daily_lag_features, country_location_stats
SELECT country, obs_date AS window_start, lead(obs_date, 30) OVER days AS target_start,
    list([d.latitude, d.longitude, abs_latitude, latitude_normalized, hemisphere_encoded, climate_zone_encoded,
          month, day_of_month, day_of_week, day_of_year, quarter, is_weekend,
          month_sin, month_cos, day_sin, day_cos, day_of_year_sin, day_of_year_cos,
          temperature_celsius, humidity, pressure_mb, wind_kph, precip_mm, cloud, uv_index])
        OVER (days ROWS BETWEEN CURRENT ROW AND 29 FOLLOWING) AS inputs,
    list(temperature_celsius) OVER (days ROWS BETWEEN 30 FOLLOWING AND 36 FOLLOWING) AS targets
FROM daily_lag_features d JOIN country_location_stats USING (country)
WINDOW days AS (PARTITION BY country ORDER BY obs_date)
QUALIFY lead(obs_date, 36) OVER days IS NOT NULL
