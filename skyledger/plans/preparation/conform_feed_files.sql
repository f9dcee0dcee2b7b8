-- uses: readings_by_header
SELECT sent.* REPLACE (
        coalesce(sent.temperature_celsius, (sent.temperature_fahrenheit - 32) / 1.8) AS temperature_celsius,
        coalesce(sent.temperature_fahrenheit, sent.temperature_celsius * 1.8 + 32) AS temperature_fahrenheit,
        coalesce(sent.wind_kph, sent.wind_mph * 1.609344) AS wind_kph,
        coalesce(sent.wind_mph, sent.wind_kph / 1.609344) AS wind_mph,
        coalesce(sent.pressure_mb, sent.pressure_in * 33.8639) AS pressure_mb,
        coalesce(sent.pressure_in, sent.pressure_mb / 33.8639) AS pressure_in,
        coalesce(sent.precip_mm, sent.precip_in * 25.4) AS precip_mm,
        coalesce(sent.precip_in, sent.precip_mm / 25.4) AS precip_in,
        coalesce(sent.feels_like_celsius, (sent.feels_like_fahrenheit - 32) / 1.8) AS feels_like_celsius,
        coalesce(sent.feels_like_fahrenheit, sent.feels_like_celsius * 1.8 + 32) AS feels_like_fahrenheit,
        coalesce(sent.visibility_km, sent.visibility_miles * 1.609344) AS visibility_km,
        coalesce(sent.visibility_miles, sent.visibility_km / 1.609344) AS visibility_miles,
        coalesce(sent.gust_kph, sent.gust_mph * 1.609344) AS gust_kph,
        coalesce(sent.gust_mph, sent.gust_kph / 1.609344) AS gust_mph),
    len([twins FOR twins IN [
        [sent.temperature_celsius, sent.temperature_fahrenheit], [sent.wind_kph, sent.wind_mph],
        [sent.pressure_mb, sent.pressure_in], [sent.precip_mm, sent.precip_in],
        [sent.feels_like_celsius, sent.feels_like_fahrenheit], [sent.visibility_km, sent.visibility_miles],
        [sent.gust_kph, sent.gust_mph]] IF list_count(twins) = 1])::INT AS converted_cells
FROM readings_by_header AS sent
