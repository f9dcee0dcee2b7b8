-- uses: resample_daily_gap_fill, hybrid_feature_list
SELECT feature, feature_group, feature_index, avg(value) AS center,
    CASE WHEN stddev_pop(value) < 1e-9 THEN 1 ELSE stddev_pop(value) END AS scale,
    count(*) AS fitted_rows, count(DISTINCT country) AS num_countries
FROM (UNPIVOT resample_daily_gap_fill ON COLUMNS(* EXCLUDE (country, obs_date, is_filled)) INTO NAME feature VALUE value)
JOIN hybrid_feature_list USING (feature)
GROUP BY ALL
