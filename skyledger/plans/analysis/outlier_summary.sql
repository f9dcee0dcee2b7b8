-- uses: numeric_values
WITH limits AS (
    SELECT column_name, avg(value) AS mean, stddev_pop(value) AS deviation,
        quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3,
        q1 - 1.5 * (q3 - q1) AS lower_bound, q3 + 1.5 * (q3 - q1) AS upper_bound
    FROM numeric_values
    WHERE column_name IN ('temperature_celsius', 'humidity', 'pressure_mb', 'wind_kph', 'precip_mm', 'cloud', 'uv_index')
    GROUP BY column_name
)
SELECT column_name, count(value) AS value_count, count(*) FILTER (abs(value - mean) > 3 * deviation) AS zscore_outliers,
    100 * zscore_outliers / nullif(value_count, 0) AS zscore_pct, lower_bound, upper_bound,
    count(*) FILTER (value < lower_bound - 1e-9 OR value > upper_bound + 1e-9) AS iqr_outliers,
    100 * iqr_outliers / nullif(value_count, 0) AS iqr_pct
FROM numeric_values JOIN limits USING (column_name)
GROUP BY column_name, lower_bound, upper_bound
