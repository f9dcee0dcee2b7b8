-- uses: daily_country_series, series_features
WITH gated AS (
    SELECT country, count(*) AS daily_rows, count(split) AS feature_rows, count(*) FILTER (split = 'test') AS test_rows,
        CASE WHEN daily_rows < 20 THEN 'insufficient_daily_data'
             WHEN feature_rows < 15 THEN 'insufficient_after_features'
             WHEN test_rows < 3 THEN 'insufficient_test_data'
             ELSE 'eligible' END AS status
    FROM daily_country_series LEFT JOIN series_features USING (country, obs_date)
    GROUP BY country
)
SELECT *, count(*) OVER (PARTITION BY status) AS status_count FROM gated
