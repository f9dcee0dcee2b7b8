-- uses: reading_zones, zoned_readings
SELECT climate_zone, zone_code, count(row_id) AS records, 100 * records / nullif(sum(records) OVER (), 0) AS share_pct,
    avg(temperature_celsius) AS temp_mean, stddev_samp(temperature_celsius) AS temp_std,
    min(temperature_celsius) AS temp_min, max(temperature_celsius) AS temp_max,
    CASE WHEN temp_mean IS NOT NULL THEN row_number() OVER (ORDER BY temp_mean DESC NULLS LAST, zone_code) END AS warmth_rank
FROM reading_zones LEFT JOIN zoned_readings USING (climate_zone)
GROUP BY climate_zone, zone_code
