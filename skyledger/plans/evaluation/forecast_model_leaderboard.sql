-- uses: forecast_actual_pairs
SELECT model_name, count(*) AS pair_count, avg(abs(error)) AS mae, sqrt(avg(error * error)) AS rmse,
    coalesce(100 * avg(abs(error / nullif(actual, 0))) FILTER (abs(actual) > 1e-9), 0) AS mape,
    CASE WHEN min(actual) = max(actual) THEN 0 ELSE 1 - avg(error * error) / var_pop(actual) END AS r2,
    row_number() OVER (ORDER BY rmse, model_name) AS model_rank,
    coalesce(100 * (1 - mae / nullif(max(mae) OVER (), 0)), 0) AS improvement_pct
FROM forecast_actual_pairs WHERE actual IS NOT NULL
GROUP BY model_name
