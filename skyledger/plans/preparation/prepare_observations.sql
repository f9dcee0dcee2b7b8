WITH kept AS (
    SELECT min(row_id) AS row_id, * EXCLUDE (row_id) FROM observations GROUP BY ALL
), filled AS (
    SELECT * REPLACE (
        regexp_replace(country, '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g') AS country,
        coalesce(latitude, median(latitude::DOUBLE) OVER ()) AS latitude,
        coalesce(longitude, median(longitude::DOUBLE) OVER ()) AS longitude,
        coalesce(last_updated_epoch, median(last_updated_epoch::DOUBLE) OVER ()) AS last_updated_epoch,
        coalesce(temperature_celsius, median(temperature_celsius::DOUBLE) OVER ()) AS temperature_celsius,
        coalesce(temperature_fahrenheit, median(temperature_fahrenheit::DOUBLE) OVER ()) AS temperature_fahrenheit,
        coalesce(wind_mph, median(wind_mph::DOUBLE) OVER ()) AS wind_mph,
        coalesce(wind_kph, median(wind_kph::DOUBLE) OVER ()) AS wind_kph,
        coalesce(wind_degree, median(wind_degree::DOUBLE) OVER ()) AS wind_degree,
        coalesce(pressure_mb, median(pressure_mb::DOUBLE) OVER ()) AS pressure_mb,
        coalesce(pressure_in, median(pressure_in::DOUBLE) OVER ()) AS pressure_in,
        coalesce(precip_mm, median(precip_mm::DOUBLE) OVER ()) AS precip_mm,
        coalesce(precip_in, median(precip_in::DOUBLE) OVER ()) AS precip_in,
        coalesce(humidity, median(humidity::DOUBLE) OVER ()) AS humidity,
        coalesce(cloud, median(cloud::DOUBLE) OVER ()) AS cloud,
        coalesce(feels_like_celsius, median(feels_like_celsius::DOUBLE) OVER ()) AS feels_like_celsius,
        coalesce(feels_like_fahrenheit, median(feels_like_fahrenheit::DOUBLE) OVER ()) AS feels_like_fahrenheit,
        coalesce(visibility_km, median(visibility_km::DOUBLE) OVER ()) AS visibility_km,
        coalesce(visibility_miles, median(visibility_miles::DOUBLE) OVER ()) AS visibility_miles,
        coalesce(uv_index, median(uv_index::DOUBLE) OVER ()) AS uv_index,
        coalesce(gust_mph, median(gust_mph::DOUBLE) OVER ()) AS gust_mph,
        coalesce(gust_kph, median(gust_kph::DOUBLE) OVER ()) AS gust_kph,
        coalesce(air_quality_carbon_monoxide, median(air_quality_carbon_monoxide::DOUBLE) OVER ()) AS air_quality_carbon_monoxide,
        coalesce(air_quality_ozone, median(air_quality_ozone::DOUBLE) OVER ()) AS air_quality_ozone,
        coalesce(air_quality_nitrogen_dioxide, median(air_quality_nitrogen_dioxide::DOUBLE) OVER ()) AS air_quality_nitrogen_dioxide,
        coalesce(air_quality_sulphur_dioxide, median(air_quality_sulphur_dioxide::DOUBLE) OVER ()) AS air_quality_sulphur_dioxide,
        coalesce(air_quality_pm2_5, median(air_quality_pm2_5::DOUBLE) OVER ()) AS air_quality_pm2_5,
        coalesce(air_quality_pm10, median(air_quality_pm10::DOUBLE) OVER ()) AS air_quality_pm10,
        coalesce(air_quality_us_epa_index, median(air_quality_us_epa_index::DOUBLE) OVER ()) AS air_quality_us_epa_index,
        coalesce(air_quality_gb_defra_index, median(air_quality_gb_defra_index::DOUBLE) OVER ()) AS air_quality_gb_defra_index,
        coalesce(moon_illumination, median(moon_illumination::DOUBLE) OVER ()) AS moon_illumination)
    FROM kept
)
SELECT *,
    month(last_updated) AS month, dayofyear(last_updated) AS day_of_year, coalesce(hour(last_updated), 12) AS hour,
    abs(latitude) AS abs_latitude, abs(latitude) / 90 AS latitude_normalized, (latitude >= 0)::INT AS hemisphere_encoded,
    sin(2 * pi() * month / 12) AS month_sin, cos(2 * pi() * month / 12) AS month_cos,
    sin(2 * pi() * day_of_year / 365) AS day_year_sin, cos(2 * pi() * day_of_year / 365) AS day_year_cos,
    sin(2 * pi() * hour / 24) AS hour_sin, cos(2 * pi() * hour / 24) AS hour_cos
FROM filled
