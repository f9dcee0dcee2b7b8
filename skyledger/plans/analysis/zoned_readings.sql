-- uses: fixed_readings, reading_zones
SELECT r.*, climate_zone, CASE WHEN latitude >= 0 THEN 'Northern' WHEN latitude < 0 THEN 'Southern' END AS hemisphere
FROM fixed_readings r LEFT JOIN reading_zones ON abs(latitude) >= zone_from AND abs(latitude) < zone_under
