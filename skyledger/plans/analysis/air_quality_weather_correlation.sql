-- uses: numeric_cells
SELECT y.name AS air_column, x.name AS weather_column, count(*) AS pair_count,
    CASE WHEN min(x.value) < max(x.value) AND min(y.value) < max(y.value) THEN corr(x.value, y.value) END AS correlation,
    CASE WHEN min(x.value) < max(x.value) THEN regr_slope(y.value, x.value) END AS slope,
    avg(y.value) - slope * avg(x.value) AS intercept
FROM numeric_cells x JOIN numeric_cells y USING (row_id)
WHERE y.name LIKE 'air_quality%' AND x.name IN ('temperature_celsius', 'humidity', 'wind_kph', 'pressure_mb')
GROUP BY x.name, y.name
