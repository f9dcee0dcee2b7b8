-- uses: delivered_readings, fixed_readings, daily_country_series, stream_closed_days
WITH late AS (
    SELECT country, last_updated::DATE AS obs_date, count(*) AS late_readings
    FROM fixed_readings
    WHERE row_id IN (SELECT row_id FROM delivered_readings WHERE is_late)
    GROUP BY ALL
)
SELECT d.*, late_readings, p.readings IS NOT NULL AS was_published,
    d.temperature_celsius - p.temperature_celsius AS temperature_shift
FROM daily_country_series d JOIN late USING (country, obs_date) LEFT JOIN stream_closed_days p USING (country, obs_date)
