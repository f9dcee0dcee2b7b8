-- uses: delivered_readings, fixed_readings
WITH clocked AS (
    SELECT f.country, d.last_updated::DATE AS obs_date, max(d.last_updated) OVER () AS at_end,
        max(d.last_updated) OVER (ORDER BY delivery RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS on_arrival
    FROM delivered_readings d JOIN fixed_readings f USING (row_id)
), outcomes AS (
    SELECT delay_hours, country, obs_date, count(*) AS readings,
        count(*) FILTER (obs_date + 1 <= on_arrival - to_hours(delay_hours)) AS late,
        bool_and(obs_date + 1 <= at_end - to_hours(delay_hours)) AS closed
    FROM (SELECT *, unnest([0, 6, 12, 24, 48, 96, 168, 336, 720, 1440]) AS delay_hours FROM clocked)
    GROUP BY ALL
)
SELECT delay_hours, sum(late)::BIGINT AS late_readings, 100 * sum(late) / sum(readings) AS late_pct,
    count(*) FILTER (closed AND late = 0) AS complete_days,
    count(*) FILTER (late BETWEEN 1 AND readings - 1) AS incomplete_days,
    count(*) FILTER (late = readings) AS missed_days, count(*) FILTER (NOT closed) AS open_days
FROM outcomes
GROUP BY ALL
