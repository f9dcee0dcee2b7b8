-- uses: engineer_features
WITH numbers AS (
    SELECT temperature_celsius AS target,
        COLUMNS(* EXCLUDE (row_id, country, condition_text, wind_direction, sunrise, sunset, moon_phase))::DOUBLE
    FROM engineer_features WHERE temperature_celsius IS NOT NULL
), ranked AS (
    SELECT feature, count(*) AS pair_count,
        CASE WHEN min(value) < max(value) AND min(target) < max(target) THEN corr(value, target) END AS correlation,
        CASE WHEN correlation IS NOT NULL
             THEN row_number() OVER (ORDER BY round(correlation, 9) DESC NULLS LAST, feature) END AS correlation_rank
    FROM (UNPIVOT numbers ON COLUMNS(* EXCLUDE (target)) INTO NAME feature VALUE value)
    GROUP BY feature
)
SELECT *, coalesce(correlation_rank <= 8 OR correlation_rank > max(correlation_rank) OVER () - 8, false) AS is_selected
FROM ranked
