-- uses: fixed_readings
SELECT latitude, longitude, avg(temperature_celsius) AS temp_mean,
    any_value(location_name ORDER BY row_id) AS location_name, any_value(country ORDER BY row_id) AS country
FROM fixed_readings WHERE latitude IS NOT NULL AND longitude IS NOT NULL
GROUP BY latitude, longitude
