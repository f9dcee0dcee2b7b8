SELECT row_id, country, last_updated, [rule FOR rule IN [
        CASE WHEN latitude IS NULL OR abs(latitude) > 90 THEN 'latitude' END,
        CASE WHEN longitude IS NULL OR abs(longitude) > 180 THEN 'longitude' END,
        CASE WHEN abs(temperature_celsius) > 60 THEN 'temperature_celsius' END,
        CASE WHEN humidity NOT BETWEEN 0 AND 100 THEN 'humidity' END,
        CASE WHEN pressure_mb NOT BETWEEN 900 AND 1100 THEN 'pressure_mb' END,
        CASE WHEN wind_kph < 0 THEN 'wind_kph' END,
        CASE WHEN cloud NOT BETWEEN 0 AND 100 THEN 'cloud' END,
        CASE WHEN precip_mm < 0 THEN 'precip_mm' END,
        CASE WHEN uv_index NOT BETWEEN 0 AND 15 THEN 'uv_index' END,
        CASE WHEN visibility_km < 0 THEN 'visibility_km' END
    ] IF rule IS NOT NULL] AS violations
FROM observations
WHERE len(violations) > 0
