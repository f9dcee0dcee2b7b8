-- uses: forecast_actual_pairs
SELECT model_name, target_date, count(*) AS pair_count, avg(error) AS bias,
    avg(abs(error)) AS mae, sqrt(avg(error * error)) AS rmse
FROM forecast_actual_pairs WHERE actual IS NOT NULL
GROUP BY ALL
