WITH delivered AS (
    SELECT *, 10 * (row_id::HUGEINT - min(row_id) OVER ()) // (max(row_id::HUGEINT) OVER () - min(row_id) OVER () + 1) AS delivery
    FROM observations
    QUALIFY country IS NOT NULL AND last_updated IS NOT NULL
)
SELECT *,
    coalesce(last_updated::DATE + 1 <= max(last_updated) OVER earlier - INTERVAL 48 HOURS, false) AS is_late,
    last_updated::DATE + 1 <= max(last_updated) OVER () - INTERVAL 48 HOURS AS day_is_closed
FROM delivered
WINDOW earlier AS (ORDER BY delivery RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
