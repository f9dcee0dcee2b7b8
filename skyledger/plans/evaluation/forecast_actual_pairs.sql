-- uses: current_forecasts, daily_country_series
SELECT model_name, f.country, start_date, horizon, forecast_id, f.latitude, start_date + horizon - 1 AS target_date,
    temps[horizon] AS predicted, temperature_celsius AS actual, predicted - actual AS error
FROM (SELECT *, unnest([1, 2, 3, 4, 5, 6, 7]) AS horizon FROM current_forecasts) f
LEFT JOIN daily_country_series d ON d.country = f.country AND d.obs_date = start_date + horizon - 1
WHERE predicted IS NOT NULL
