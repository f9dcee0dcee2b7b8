-- uses: fixed_readings
SELECT country, row_number() OVER (ORDER BY count(*) DESC, country) AS volume_rank, count(*) AS records,
    avg(temperature_celsius) FILTER (month(last_updated) = 1) AS month_1,
    avg(temperature_celsius) FILTER (month(last_updated) = 2) AS month_2,
    avg(temperature_celsius) FILTER (month(last_updated) = 3) AS month_3,
    avg(temperature_celsius) FILTER (month(last_updated) = 4) AS month_4,
    avg(temperature_celsius) FILTER (month(last_updated) = 5) AS month_5,
    avg(temperature_celsius) FILTER (month(last_updated) = 6) AS month_6,
    avg(temperature_celsius) FILTER (month(last_updated) = 7) AS month_7,
    avg(temperature_celsius) FILTER (month(last_updated) = 8) AS month_8,
    avg(temperature_celsius) FILTER (month(last_updated) = 9) AS month_9,
    avg(temperature_celsius) FILTER (month(last_updated) = 10) AS month_10,
    avg(temperature_celsius) FILTER (month(last_updated) = 11) AS month_11,
    avg(temperature_celsius) FILTER (month(last_updated) = 12) AS month_12
FROM fixed_readings WHERE country IS NOT NULL
GROUP BY country QUALIFY volume_rank <= 20
