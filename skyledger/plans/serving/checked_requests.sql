WITH dated AS (
    SELECT DISTINCT *,
        CASE WHEN coalesce(start_date, '') = '' THEN received_at::DATE
             ELSE CASE WHEN regexp_full_match(start_date, '\d{4}-\d\d-\d\d') THEN try_cast(start_date AS DATE) END END AS start_day
    FROM forecast_requests
)
SELECT *, [rule FOR rule IN [
        CASE WHEN latitude IS NULL OR abs(latitude) > 90 THEN 'latitude' END,
        CASE WHEN longitude IS NULL OR abs(longitude) > 180 THEN 'longitude' END,
        CASE WHEN start_day IS NULL THEN 'start_date' END,
        CASE WHEN scenario.humidity NOT BETWEEN 0 AND 100 THEN 'humidity' END,
        CASE WHEN scenario.pressure_mb NOT BETWEEN 900 AND 1100 THEN 'pressure_mb' END,
        CASE WHEN scenario.wind_kph < 0 THEN 'wind_kph' END,
        CASE WHEN scenario.cloud NOT BETWEEN 0 AND 100 THEN 'cloud' END,
        CASE WHEN scenario.precip_mm < 0 THEN 'precip_mm' END,
        CASE WHEN scenario.uv_index NOT BETWEEN 0 AND 15 THEN 'uv_index' END,
        CASE WHEN scenario.visibility_km < 0 THEN 'visibility_km' END
    ] IF rule IS NOT NULL] AS violations,
    len(violations) = 0 AS is_valid
FROM dated
