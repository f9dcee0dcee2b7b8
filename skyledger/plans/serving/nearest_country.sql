-- uses: country_location_stats
WITH points AS (
    SELECT DISTINCT request_id, latitude, longitude FROM forecast_requests WHERE abs(latitude) <= 90 AND abs(longitude) <= 180
), closest AS (
    SELECT request_id, p.latitude, country, c.latitude AS country_latitude, c.longitude AS country_longitude,
        2 * 6371 * asin(sqrt(least(1, abs(sin(radians(c.latitude - p.latitude) / 2) ^ 2
            + cos(radians(p.latitude)) * cos(radians(c.latitude)) * sin(radians(c.longitude - p.longitude) / 2) ^ 2))))
            AS distance_km
    FROM points p, country_location_stats c
    QUALIFY distance_km <= min(distance_km) OVER (PARTITION BY request_id) + 1e-6
)
SELECT request_id, country, distance_km, country_latitude, country_longitude,
    ['Tropical', 'Subtropical', 'Temperate', 'Continental', 'Polar'][
        1 + len([edge FOR edge IN [23.5, 35, 55, 66.5] IF abs(latitude) > edge])] AS climate_zone,
    CASE WHEN latitude >= 0 THEN 'Northern' WHEN latitude < 0 THEN 'Southern' END AS hemisphere
FROM closest
QUALIFY country = min(country) OVER (PARTITION BY request_id)
