-- uses: fixed_readings
WITH ranked AS (
    SELECT country, count(temperature_celsius) AS records, avg(temperature_celsius) AS temp_mean,
        stddev_samp(temperature_celsius) AS temp_std, avg(humidity) AS humidity_mean,
        row_number() OVER (ORDER BY round(temp_mean, 9) DESC, country) AS place, count(*) OVER () AS n
    FROM fixed_readings WHERE country IS NOT NULL
    GROUP BY country HAVING records >= 100
)
SELECT * FROM (
    SELECT unnest(['hottest', 'coldest']) AS side, unnest([place, n + 1 - place]) AS side_rank, * EXCLUDE (place, n) FROM ranked
) WHERE side_rank <= 15
