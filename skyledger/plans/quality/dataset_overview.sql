-- uses: missing_flags, country_records
SELECT * FROM (
    SELECT count(*) AS total_rows,
        count(*) - (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (row_id) FROM observations)) AS repeated_rows,
        (SELECT count(*) FILTER (is_missing) FROM missing_flags) AS missing_cells,
        (SELECT 100 * avg(is_missing::INT) FROM missing_flags) AS missing_pct,
        count(DISTINCT country) AS country_count, count(DISTINCT location_name) AS location_count,
        min(last_updated)::DATE AS first_date, max(last_updated)::DATE AS last_date
    FROM observations
) POSITIONAL JOIN (
    SELECT min(records) AS min_records, max(records) AS max_records, avg(records) AS mean_records,
        median(records) AS median_records, first(name ORDER BY records, name) AS smallest_country,
        first(name ORDER BY records DESC, name) AS largest_country
    FROM country_records
)
