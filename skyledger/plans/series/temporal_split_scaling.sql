-- uses: daily_lag_features
WITH cut AS (
    SELECT dates[floor(0.8 * len(dates))::INT + 1] AS first_test_date
    FROM (SELECT list(DISTINCT obs_date ORDER BY obs_date) AS dates FROM daily_lag_features)
), cells AS (
    SELECT country, obs_date, temperature_celsius AS target,
        CASE WHEN obs_date < (FROM cut) THEN 'train' ELSE 'test' END AS split,
        unnest(range(24)) AS place,
        unnest([country_encoded, latitude, longitude, month, day_of_month, day_of_week, day_of_year, quarter,
                is_weekend, month_sin, month_cos, day_sin, day_cos, day_of_year_sin, day_of_year_cos,
                temp_lag_1, temp_lag_2, temp_lag_3, temp_lag_7, temp_lag_14, temp_lag_30,
                temp_rolling_mean_7, temp_rolling_mean_14, temp_rolling_std_7]) AS value
    FROM daily_lag_features
), scaler AS (
    SELECT place, avg(value) AS center, CASE WHEN stddev_pop(value) < 1e-9 THEN 1 ELSE stddev_pop(value) END AS scale
    FROM cells WHERE split = 'train' GROUP BY place
)
SELECT country, obs_date, split, list((value - center) / scale ORDER BY place) FILTER (scale IS NOT NULL) AS features, target
FROM cells LEFT JOIN scaler USING (place)
GROUP BY ALL
