-- uses: series_features, model_eligibility_gates
SELECT country, count(*) AS test_size, avg(abs(error)) AS mae, sqrt(avg(error * error)) AS rmse,
    coalesce(100 * avg(abs(error / nullif(actual, 0))) FILTER (abs(actual) > 1e-9), 0) AS mape
FROM (SELECT *, temperature_celsius AS actual, temp_lag_1 - temperature_celsius AS error FROM series_features)
JOIN model_eligibility_gates USING (country)
WHERE split = 'test' AND status = 'eligible'
GROUP BY country
