-- uses: zoned_readings
SELECT hemisphere, count(*) AS records, avg(temperature_celsius) AS temp_mean, stddev_samp(temperature_celsius) AS temp_std,
    min(temperature_celsius) AS temp_min, max(temperature_celsius) AS temp_max,
    avg(humidity) AS humidity_mean, stddev_samp(humidity) AS humidity_std
FROM zoned_readings WHERE hemisphere IS NOT NULL
GROUP BY hemisphere
