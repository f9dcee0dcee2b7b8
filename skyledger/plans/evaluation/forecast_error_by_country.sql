-- uses: forecast_actual_pairs
WITH ranked AS (
    SELECT model_name, country, count(*) AS pair_count, avg(abs(error)) AS mae, sqrt(avg(error * error)) AS rmse,
        row_number() OVER (PARTITION BY model_name ORDER BY round(mae, 9), country) AS country_rank,
        count(*) OVER (PARTITION BY model_name) AS n
    FROM forecast_actual_pairs WHERE actual IS NOT NULL
    GROUP BY model_name, country
)
SELECT * EXCLUDE (n), CASE country_rank WHEN 1 THEN 'best' WHEN n THEN 'worst' WHEN n // 2 + 1 THEN 'median' END AS standing
FROM ranked
