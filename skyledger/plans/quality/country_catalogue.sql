SELECT country, first(latitude ORDER BY row_id) AS latitude, first(longitude ORDER BY row_id) AS longitude,
    count(*) AS records, row_number() OVER (ORDER BY country) AS list_position
FROM observations WHERE country IS NOT NULL
GROUP BY country
