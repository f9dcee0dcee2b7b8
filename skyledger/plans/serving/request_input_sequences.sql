-- uses: checked_requests
WITH steps AS (
    SELECT *, 14 - least(len(history), 14) AS padding, 2 * pi() * month(start_day - (14 - step)::INT) / 12 AS angle,
        CASE WHEN scenario IS NOT NULL THEN 'scenario' WHEN len(history) > 0 THEN 'history' ELSE 'defaults' END AS input_source,
        CASE WHEN scenario IS NOT NULL THEN scenario WHEN step > padding THEN history[step - padding] END AS s
    FROM (SELECT *, unnest(range(1, 15)) AS step FROM checked_requests WHERE is_valid)
)
SELECT request_id, input_source,
    flatten(list([
        coalesce(s.humidity, 50), coalesce(s.pressure_mb, 1013), coalesce(s.wind_kph, 10), coalesce(s.cloud, 50),
        coalesce(s.precip_mm, 0), coalesce(s.uv_index, 5), coalesce(s.visibility_km, 10), 15, 180,
        coalesce(s.air_quality_ozone, 50), coalesce(s.air_quality_pm2_5, 15), sin(angle), cos(angle)
    ] ORDER BY step)) AS inputs,
    [latitude, longitude, abs(latitude), (latitude >= 0)::INT] AS statics
FROM steps GROUP BY ALL
