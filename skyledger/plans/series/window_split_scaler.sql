-- uses: hybrid_training_windows, hybrid_feature_list
WITH sizes AS (
    SELECT 7 * count(*) // 10 AS train_windows, 3 * count(*) // 20 AS validation_windows,
        count(*) - train_windows - validation_windows AS test_windows
    FROM hybrid_training_windows
), train AS (
    FROM hybrid_training_windows QUALIFY row_number() OVER (ORDER BY country, window_start) <= 7 * count(*) OVER () // 10
), cells AS (
    SELECT unnest(step) AS value, generate_subscripts(step, 1) AS feature_index FROM (SELECT unnest(inputs) AS step FROM train)
), scaler AS (
    SELECT feature_index, avg(value) AS center, CASE WHEN stddev_pop(value) < 1e-9 THEN 1 ELSE stddev_pop(value) END AS scale
    FROM cells GROUP BY ALL
)
SELECT feature, feature_index, center, scale, sizes.*
FROM hybrid_feature_list LEFT JOIN scaler USING (feature_index), sizes
WHERE feature_group = 'dynamic'
