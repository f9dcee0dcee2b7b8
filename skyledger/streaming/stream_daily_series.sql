-- uses: daily_country_series
SELECT * FROM daily_country_series
