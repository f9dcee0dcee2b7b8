-- uses: fixed_readings
SELECT country, count(*) AS month_count, max(mean) AS warmest_mean, min(mean) AS coldest_mean,
    max(mean) - min(mean) AS amplitude, row_number() OVER (ORDER BY round(amplitude, 9) DESC, country) AS amplitude_rank
FROM (SELECT country, month(last_updated) AS month, avg(temperature_celsius) AS mean FROM fixed_readings GROUP BY ALL)
WHERE COLUMNS(*) IS NOT NULL
GROUP BY country
