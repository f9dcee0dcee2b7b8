SELECT o.* REPLACE (coalesce(f.country, o.country) AS country)
FROM observations o LEFT JOIN country_fixes f ON f.raw_name = o.country
