-- uses: forecast_actual_pairs, reading_zones
SELECT model_name, coalesce(zone, 'All') AS climate_zone, coalesce(day, 0) AS horizon, count(*) AS pair_count,
    avg(abs(error)) AS mae, sqrt(avg(error * error)) AS rmse
FROM (
    SELECT model_name, coalesce(climate_zone, 'Unknown') AS zone, horizon AS day, error
    FROM forecast_actual_pairs LEFT JOIN reading_zones ON abs(latitude) >= zone_from AND abs(latitude) < zone_under
    WHERE actual IS NOT NULL
)
GROUP BY model_name, CUBE (zone, day)
