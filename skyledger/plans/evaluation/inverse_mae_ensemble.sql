-- uses: forecast_actual_pairs
WITH weighted AS (
    SELECT *, avg(abs(error)) OVER (PARTITION BY country, model_name) AS mae,
        CASE WHEN mae IS NULL THEN 0 ELSE 1 / greatest(mae, 1e-9) END AS weight
    FROM forecast_actual_pairs
)
SELECT country, start_date, horizon, count(*) AS model_count,
    CASE WHEN sum(weight) = 0 THEN avg(predicted) ELSE sum(weight * predicted) / sum(weight) END AS ensemble,
    stddev_pop(predicted) AS spread, ensemble - spread AS lower_bound, ensemble + spread AS upper_bound, actual
FROM weighted GROUP BY country, start_date, horizon, actual
