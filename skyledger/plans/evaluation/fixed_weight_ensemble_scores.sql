-- uses: forecast_actual_pairs
WITH cases AS (
    SELECT f.error AS forest, b.error AS boosted, r.error AS ridge, (forest + boosted + ridge) / 3 AS average,
        0.5 * forest + 0.35 * boosted + 0.15 * ridge AS weighted
    FROM (FROM forecast_actual_pairs WHERE model_name = 'forest') f
    JOIN (FROM forecast_actual_pairs WHERE model_name = 'boosted') b USING (country, start_date, horizon)
    JOIN (FROM forecast_actual_pairs WHERE model_name = 'ridge') r USING (country, start_date, horizon)
)
SELECT predictor, count(*) AS case_count, avg(abs(error)) AS mae, sqrt(avg(error * error)) AS rmse,
    row_number() OVER (ORDER BY mae, predictor) AS predictor_rank
FROM (UNPIVOT cases ON COLUMNS(*) INTO NAME predictor VALUE error)
GROUP BY predictor
