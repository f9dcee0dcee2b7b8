-- uses: daily_country_series
WITH featured AS (
    SELECT country, obs_date, temperature_celsius, humidity, pressure_mb, wind_kph, precip_mm, cloud, uv_index,
        lag(t, 1) OVER days AS temp_lag_1, lag(t, 2) OVER days AS temp_lag_2,
        lag(t, 3) OVER days AS temp_lag_3, lag(t, 7) OVER days AS temp_lag_7,
        CASE WHEN count(t) OVER last_7 = 7 THEN avg(t) OVER last_7 END AS temp_rolling_mean_7,
        CASE WHEN count(t) OVER last_7 = 7 THEN stddev_samp(t) OVER last_7 END AS temp_rolling_std_7,
        CASE WHEN count(t) OVER last_14 = 14 THEN avg(t) OVER last_14 END AS temp_rolling_mean_14,
        isodow(obs_date) - 1 AS day_of_week,
        sin(2 * pi() * day_of_week / 7) AS day_sin, cos(2 * pi() * day_of_week / 7) AS day_cos
    FROM (SELECT *, temperature_celsius AS t FROM daily_country_series)
    WINDOW days AS (PARTITION BY country ORDER BY obs_date),
        last_7 AS (PARTITION BY country ORDER BY obs_date ROWS 6 PRECEDING),
        last_14 AS (PARTITION BY country ORDER BY obs_date ROWS 13 PRECEDING)
)
SELECT *,
    CASE WHEN row_number() OVER (PARTITION BY country ORDER BY obs_date) <= floor(0.8 * count(*) OVER (PARTITION BY country))
         THEN 'train' ELSE 'test' END AS split
FROM featured WHERE COLUMNS(*) IS NOT NULL
