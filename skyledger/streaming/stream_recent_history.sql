-- uses: daily_country_series
WITH wanted AS (
    SELECT country, latest_date, latest_date - unnest(range(30))::INT AS obs_date
    FROM (SELECT country, max(obs_date) AS latest_date FROM daily_country_series WHERE temperature_celsius IS NOT NULL GROUP BY ALL)
)
SELECT country, latest_date, list(temperature_celsius ORDER BY obs_date) AS temps,
    count(temperature_celsius) AS day_count, day_count = 30 AS is_complete
FROM wanted LEFT JOIN daily_country_series USING (country, obs_date)
GROUP BY country, latest_date
