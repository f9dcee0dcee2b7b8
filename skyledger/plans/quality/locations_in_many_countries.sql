SELECT location_name, count(*) AS country_count, list(country ORDER BY first_row)[:5] AS first_countries
FROM (SELECT location_name, country, min(row_id) AS first_row FROM observations GROUP BY ALL)
WHERE location_name IS NOT NULL AND country IS NOT NULL
GROUP BY location_name HAVING count(*) > 1
