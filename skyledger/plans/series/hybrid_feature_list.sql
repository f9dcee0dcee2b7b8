SELECT unnest(features) AS feature, feature_group, generate_subscripts(features, 1) AS feature_index
FROM (VALUES
    ('dynamic', ['humidity', 'pressure_mb', 'wind_kph', 'cloud', 'precip_mm', 'uv_index', 'visibility_km', 'gust_kph',
                 'wind_degree', 'air_quality_ozone', 'air_quality_pm2_5', 'month_sin', 'month_cos']),
    ('static', ['latitude', 'longitude', 'abs_latitude', 'hemisphere_encoded'])
) lists(feature_group, features)
