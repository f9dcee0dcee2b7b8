-- uses: forecast_actual_pairs
SELECT model_name, count(*) AS pair_count, avg(error) AS error_mean, sqrt(avg(d ^ 2)) AS error_std,
    CASE WHEN error_std >= 1e-9 THEN avg(d ^ 3) / error_std ^ 3 END AS error_skewness,
    CASE WHEN error_std >= 1e-9 THEN avg(d ^ 4) / error_std ^ 4 - 3 END AS error_kurtosis,
    quantile_cont(abs(error), 0.95) AS abs_error_p95
FROM (SELECT *, error - avg(error) OVER (PARTITION BY model_name) AS d FROM forecast_actual_pairs WHERE error IS NOT NULL)
GROUP BY model_name
