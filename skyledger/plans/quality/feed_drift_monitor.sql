-- uses: feed_readings
WITH cells AS (
    FROM (
        SELECT file_name, COLUMNS(* EXCLUDE (
            row_id, line_id, file_name, country, location_name, timezone, last_updated_epoch, last_updated,
            condition_text, wind_direction, sunrise, sunset, moonrise, moonset, moon_phase))::DOUBLE
        FROM (FROM feed_readings UNION ALL BY NAME FROM observations)
    ) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (file_name))))
), counts AS (
    SELECT file_name, column_name, value, count(*) AS n FROM cells GROUP BY ALL
), sides AS (
    SELECT f.file_name, column_name, value, if(c.file_name IS NULL, 0, n) AS own, if(c.file_name IS NULL, n, 0) AS stored
    FROM (SELECT DISTINCT file_name FROM feed_readings) f JOIN counts c ON coalesce(c.file_name, f.file_name) = f.file_name
), running AS (
    SELECT *, sum(own) OVER up_to / nullif(sum(own) OVER whole, 0) - sum(stored) OVER up_to / nullif(sum(stored) OVER whole, 0) AS gap
    FROM sides
    WINDOW whole AS (PARTITION BY file_name, column_name, value IS NULL), up_to AS (whole ORDER BY value)
)
SELECT file_name, column_name,
    sum(if(value IS NULL, 0, own))::BIGINT AS value_count, sum(if(value IS NULL, 0, stored))::BIGINT AS baseline_count,
    100 * (1 - value_count / sum(own)) AS missing_pct, 100 * (1 - baseline_count / nullif(sum(stored), 0)) AS baseline_missing_pct,
    max(abs(gap)) FILTER (value IS NOT NULL) AS ks_statistic,
    ks_statistic - greatest(0.1, 1.36 * sqrt(1 / value_count + 1 / baseline_count)) >= 1e-9 AS is_drifted
FROM running
GROUP BY file_name, column_name
