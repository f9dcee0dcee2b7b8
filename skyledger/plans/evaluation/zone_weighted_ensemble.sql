-- uses: current_forecasts, reading_zones
WITH runs AS (
    SELECT country, start_date, coalesce(b.latitude, t.latitude) AS latitude, b.temps AS b_temps, t.temps AS t_temps,
        unnest([1, 2, 3, 4, 5, 6, 7]) AS horizon
    FROM (FROM current_forecasts WHERE model_name = 'boosted') b
    FULL JOIN (FROM current_forecasts WHERE model_name = 'transformer') t USING (country, start_date)
), days AS (
    SELECT country, start_date, horizon, climate_zone, b_temps[horizon] AS boosted, t_temps[horizon] AS transformer,
        CASE WHEN climate_zone IN ('Tropical', 'Polar') THEN 0.6 WHEN climate_zone = 'Temperate' THEN 0.4 ELSE 0.5 END AS w,
        coalesce(abs(boosted - transformer) / 2, 2) AS margin
    FROM runs LEFT JOIN reading_zones ON abs(latitude) >= zone_from AND abs(latitude) < zone_under
)
SELECT * EXCLUDE (w, margin), coalesce(w * boosted + (1 - w) * transformer, boosted, transformer) AS ensemble,
    ensemble - margin AS lower_bound, ensemble + margin AS upper_bound
FROM days WHERE ensemble IS NOT NULL
