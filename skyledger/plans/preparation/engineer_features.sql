-- uses: clean_observations
SELECT * EXCLUDE (
        utc, obs_date, temperature_fahrenheit, feels_like_fahrenheit, wind_mph, gust_mph, precip_in, pressure_in,
        visibility_miles, air_quality_gb_defra_index, air_quality_pm10, air_quality_us_epa_index, location_name,
        timezone, moonrise, moonset, moon_illumination, last_updated),
    month(utc) AS month, dayofyear(utc) AS day_of_year, hour(utc) AS hour,
    sin(2 * pi() * month / 12) AS month_sin, cos(2 * pi() * month / 12) AS month_cos,
    sin(2 * pi() * day_of_year / 366) AS day_year_sin, cos(2 * pi() * day_of_year / 366) AS day_year_cos,
    sin(2 * pi() * hour / 24) AS hour_sin, cos(2 * pi() * hour / 24) AS hour_cos,
    abs(latitude) AS abs_latitude, abs(latitude) / 90 AS latitude_normalized, (latitude >= 0)::INT AS hemisphere_encoded
FROM (SELECT *, make_timestamp(last_updated_epoch * 1000000) AS utc FROM clean_observations)
