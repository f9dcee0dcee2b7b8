SELECT row_id, [
    coalesce(humidity, 60), latitude, coalesce(uv_index, 5), coalesce(pressure_mb, 1013.25), longitude,
    coalesce(wind_mph, 6.2), coalesce(gust_mph, 9.3), coalesce(air_quality_ozone, 50), coalesce(air_quality_pm10, 25),
    coalesce(gust_kph, 15), coalesce(cloud, 50), coalesce(air_quality_carbon_monoxide, 200),
    coalesce(air_quality_pm2_5, 15), coalesce(wind_degree, 180), coalesce(visibility_km, 10),
    sin(2 * pi() * month(last_updated) / 12), cos(2 * pi() * month(last_updated) / 12),
    sin(2 * pi() * dayofyear(last_updated) / 365), cos(2 * pi() * dayofyear(last_updated) / 365),
    sin(2 * pi() * hour(last_updated) / 24), cos(2 * pi() * hour(last_updated) / 24),
    abs(latitude), abs(latitude) / 90, (latitude >= 0)::INT,
    len([edge FOR edge IN [23.5, 35, 55, 66.5] IF abs(latitude) >= edge])] AS features
FROM observations
WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND last_updated IS NOT NULL
