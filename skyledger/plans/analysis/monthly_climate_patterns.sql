-- uses: zoned_readings
SELECT group_kind, group_name, month(last_updated) AS month, count(*) AS records, avg(temperature_celsius) AS temp_mean
FROM (
    UNPIVOT (FROM zoned_readings LEFT JOIN countries USING (country))
    ON climate_zone, hemisphere, continent INTO NAME group_kind VALUE group_name
)
WHERE last_updated IS NOT NULL AND temperature_celsius IS NOT NULL
GROUP BY ALL
