-- uses: zoned_readings
WITH members AS (
    SELECT group_kind, group_name, temperature_celsius AS t
    FROM (UNPIVOT zoned_readings ON climate_zone, hemisphere INTO NAME group_kind VALUE group_name)
    WHERE t IS NOT NULL
), boxes AS (
    SELECT group_kind, group_name, count(*) AS records,
        quantile_cont(t, 0.25) AS p25, quantile_cont(t, 0.5) AS p50, quantile_cont(t, 0.75) AS p75
    FROM members GROUP BY ALL
), judged AS (
    SELECT *, t BETWEEN p25 - 1.5 * (p75 - p25) - 1e-9 AND p75 + 1.5 * (p75 - p25) + 1e-9 AS inside
    FROM members JOIN boxes USING (group_kind, group_name)
)
SELECT group_kind, group_name, records, p25, p50, p75, min(t) FILTER (inside) AS whisker_low,
    max(t) FILTER (inside) AS whisker_high, count(*) FILTER (NOT inside) AS outliers
FROM judged GROUP BY ALL
