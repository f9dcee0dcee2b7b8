-- uses: country_location_stats
SELECT climate_zone, count(*) AS countries, avg(usual) AS temp_mean, stddev_samp(usual) AS temp_std,
    min(usual) AS temp_min, max(usual) AS temp_max
FROM (SELECT climate_zone, temp_mean AS usual FROM country_location_stats)
GROUP BY climate_zone
