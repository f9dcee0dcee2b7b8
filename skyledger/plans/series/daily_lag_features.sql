-- uses: daily_country_series
WITH long_enough AS (
    SELECT * EXCLUDE (readings) FROM daily_country_series QUALIFY count(*) OVER (PARTITION BY country) >= 30
), featured AS (
    SELECT *,
        month(obs_date) AS month, day(obs_date) AS day_of_month, isodow(obs_date) - 1 AS day_of_week,
        dayofyear(obs_date) AS day_of_year, week(obs_date) AS week_of_year, quarter(obs_date) AS quarter,
        (isodow(obs_date) >= 6)::INT AS is_weekend,
        sin(2 * pi() * month / 12) AS month_sin, cos(2 * pi() * month / 12) AS month_cos,
        sin(2 * pi() * day_of_week / 7) AS day_sin, cos(2 * pi() * day_of_week / 7) AS day_cos,
        sin(2 * pi() * day_of_year / 365) AS day_of_year_sin, cos(2 * pi() * day_of_year / 365) AS day_of_year_cos,
        lag(temperature_celsius, 1) OVER days AS temp_lag_1, lag(temperature_celsius, 2) OVER days AS temp_lag_2,
        lag(temperature_celsius, 3) OVER days AS temp_lag_3, lag(temperature_celsius, 7) OVER days AS temp_lag_7,
        lag(temperature_celsius, 14) OVER days AS temp_lag_14, lag(temperature_celsius, 30) OVER days AS temp_lag_30,
        avg(temperature_celsius) OVER (days ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS temp_rolling_mean_7,
        avg(temperature_celsius) OVER (days ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING) AS temp_rolling_mean_14,
        stddev_samp(temperature_celsius) OVER (days ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS temp_rolling_std_7,
        dense_rank() OVER (ORDER BY country) - 1 AS country_encoded
    FROM long_enough
    WINDOW days AS (PARTITION BY country ORDER BY obs_date)
)
SELECT * FROM featured WHERE COLUMNS(*) IS NOT NULL
