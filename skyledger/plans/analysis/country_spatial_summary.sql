-- uses: fixed_readings
SELECT country, avg(temperature_celsius) AS avg_temp, avg(latitude) AS lat, avg(longitude) AS lon,
    coalesce(any_value(iso_code), '') AS iso_code
FROM fixed_readings LEFT JOIN countries USING (country)
WHERE country IS NOT NULL
GROUP BY country
