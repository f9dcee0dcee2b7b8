-- uses: checked_requests
WITH steps AS (
    SELECT *, start_day + step::INT AS day, CASE WHEN scenario IS NULL THEN history[step + 1] ELSE scenario END AS s
    FROM (SELECT *, unnest(range(14)) AS step FROM checked_requests WHERE is_valid)
)
SELECT request_id, flatten(list([
        coalesce(s.humidity, 60), latitude, coalesce(s.uv_index, 5), coalesce(s.pressure_mb, 1013.25), longitude,
        6.2, 9.3, coalesce(s.air_quality_ozone, 50), 25, 15, coalesce(s.cloud, 50), 200,
        coalesce(s.air_quality_pm2_5, 15), 180, coalesce(s.visibility_km, 10),
        sin(2 * pi() * month(day) / 12), cos(2 * pi() * month(day) / 12),
        sin(2 * pi() * dayofyear(day) / 365), cos(2 * pi() * dayofyear(day) / 365), 0, 1,
        abs(latitude), abs(latitude) / 90, (latitude >= 0)::INT,
        len([edge FOR edge IN [23.5, 35, 55, 66.5] IF abs(latitude) >= edge])
    ] ORDER BY step)) AS inputs
FROM steps GROUP BY request_id
