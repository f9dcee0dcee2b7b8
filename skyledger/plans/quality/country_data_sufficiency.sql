-- uses: missing_flags
SELECT country, count(*) AS records, count(DISTINCT last_updated::DATE) AS total_days, total_days >= 20 AS is_sufficient,
    100 * avg(share) AS missing_pct
FROM observations JOIN (SELECT row_id, avg(is_missing::INT) AS share FROM missing_flags GROUP BY row_id) USING (row_id)
WHERE country IS NOT NULL
GROUP BY country
