-- uses: missing_flags
SELECT column_name, count(*) FILTER (is_missing) AS missing_count, 100 * avg(is_missing::INT) AS missing_pct,
    row_number() OVER (ORDER BY missing_count DESC, column_name) AS missing_rank
FROM missing_flags GROUP BY column_name
