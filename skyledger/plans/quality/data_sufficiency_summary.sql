-- uses: country_data_sufficiency
SELECT count(*) AS country_count, count(*) FILTER (NOT is_sufficient) AS insufficient_count,
    min(total_days) AS min_days, max(total_days) AS max_days,
    avg(total_days) AS mean_days, median(total_days) AS median_days
FROM country_data_sufficiency
