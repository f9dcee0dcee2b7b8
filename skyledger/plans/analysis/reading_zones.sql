SELECT * FROM (VALUES
    ('Tropical', 0, 0, 23.5), ('Subtropical', 1, 23.5, 35), ('Temperate', 2, 35, 55),
    ('Subarctic', 3, 55, 66.5), ('Polar', 4, 66.5, 'infinity'::DOUBLE)
) zones(climate_zone, zone_code, zone_from, zone_under)
