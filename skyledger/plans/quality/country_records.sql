SELECT country AS name, count(*) AS records, lower(regexp_replace(country, '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g')) AS folded
FROM observations WHERE country IS NOT NULL
GROUP BY country
