SELECT * FROM issued_forecasts
WHERE country IS NOT NULL
QUALIFY forecast_id = max(forecast_id) OVER (PARTITION BY model_name, country, start_date)
