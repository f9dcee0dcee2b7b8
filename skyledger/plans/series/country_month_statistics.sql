-- uses: daily_lag_features
SELECT country, month, count(*) AS day_count, avg(temperature_celsius) AS temp_mean,
    stddev_samp(temperature_celsius) AS temp_std, avg(temperature_celsius - overall) AS deviation
FROM (SELECT *, avg(temperature_celsius) OVER (PARTITION BY country) AS overall FROM daily_lag_features)
GROUP BY ALL
