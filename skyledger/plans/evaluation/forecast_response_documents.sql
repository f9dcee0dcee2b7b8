-- uses: forecast_actual_pairs, reading_zones
SELECT forecast_id, model_name, country, climate_zone,
    CASE WHEN latitude >= 0 THEN 'Northern' WHEN latitude < 0 THEN 'Southern' END AS hemisphere,
    list({day_index: horizon, forecast_date: target_date, day_name: dayname(target_date), temperature: predicted,
          actual: actual, abs_error: abs(error)} ORDER BY horizon) AS days,
    {min_temp: min(predicted), max_temp: max(predicted), avg_temp: avg(predicted),
     trend: ['cooling', 'stable', 'warming'][2 + sign(arg_max(predicted, horizon) - arg_min(predicted, horizon))::INT],
     actual_days: count(actual), mae: avg(abs(error))} AS summary
FROM forecast_actual_pairs LEFT JOIN reading_zones ON abs(latitude) >= zone_from AND abs(latitude) < zone_under
GROUP BY ALL
