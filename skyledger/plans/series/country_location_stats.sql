-- uses: daily_lag_features
WITH stats AS (
    SELECT country, avg(latitude) AS latitude, avg(longitude) AS longitude, country_encoded,
        avg(t) AS temp_mean, stddev_samp(t) AS temp_std, min(t) AS temp_min, max(t) AS temp_max,
        coalesce(avg(t) FILTER (month = 1), avg(t)) AS temp_mean_month_1,
        coalesce(avg(t) FILTER (month = 2), avg(t)) AS temp_mean_month_2,
        coalesce(avg(t) FILTER (month = 3), avg(t)) AS temp_mean_month_3,
        coalesce(avg(t) FILTER (month = 4), avg(t)) AS temp_mean_month_4,
        coalesce(avg(t) FILTER (month = 5), avg(t)) AS temp_mean_month_5,
        coalesce(avg(t) FILTER (month = 6), avg(t)) AS temp_mean_month_6,
        coalesce(avg(t) FILTER (month = 7), avg(t)) AS temp_mean_month_7,
        coalesce(avg(t) FILTER (month = 8), avg(t)) AS temp_mean_month_8,
        coalesce(avg(t) FILTER (month = 9), avg(t)) AS temp_mean_month_9,
        coalesce(avg(t) FILTER (month = 10), avg(t)) AS temp_mean_month_10,
        coalesce(avg(t) FILTER (month = 11), avg(t)) AS temp_mean_month_11,
        coalesce(avg(t) FILTER (month = 12), avg(t)) AS temp_mean_month_12
    FROM (SELECT *, temperature_celsius AS t FROM daily_lag_features)
    GROUP BY country, country_encoded
)
SELECT country, latitude, longitude, country_encoded, temp_mean, temp_std, temp_min, temp_max,
    CASE WHEN latitude >= 0 THEN 'Northern' ELSE 'Southern' END AS hemisphere, (latitude >= 0)::INT AS hemisphere_encoded,
    ['Tropical', 'Subtropical', 'Temperate', 'Continental', 'Polar'][zone + 1] AS climate_zone, zone AS climate_zone_encoded,
    abs(latitude) AS abs_latitude, abs(latitude) / 90 AS latitude_normalized, floor(abs(latitude) / 10)::INT AS latitude_band,
    COLUMNS('^temp_mean_month_')
FROM (SELECT *, len([edge FOR edge IN [23.5, 35, 55, 66.5] IF abs(latitude) > edge]) AS zone FROM stats)
