WITH split AS (
    SELECT line_id, file_name,
        [nullif(CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END, '')
         FOR field IN regexp_extract_all(raw_line || ',', '("(?:[^"]|"")*"|[^,"]*),', 1)] AS f
    FROM feed_lines
    WHERE NOT starts_with(raw_line, 'country,location_name,')
      AND regexp_full_match(raw_line || ',', '(("([^"]|"")*"|[^,"]*),){41}')
), numbers AS (
    SELECT *,
        [CASE WHEN regexp_full_match(field, '-?\d+(\.\d+)?') THEN field::DOUBLE END FOR field IN f] AS decimals,
        [CASE WHEN regexp_full_match(field, '-?\d+') THEN try_cast(field AS BIGINT) END FOR field IN f] AS wholes
    FROM split
)
SELECT line_id, file_name,
    f[1] AS country,
    f[2] AS location_name,
    decimals[3] AS latitude,
    decimals[4] AS longitude,
    f[5] AS timezone,
    wholes[6] AS last_updated_epoch,
    CASE WHEN regexp_full_match(f[7], '\d{4}-\d\d-\d\d \d\d:\d\d') THEN try_strptime(f[7], '%Y-%m-%d %H:%M') END AS last_updated,
    decimals[8] AS temperature_celsius,
    decimals[9] AS temperature_fahrenheit,
    f[10] AS condition_text,
    decimals[11] AS wind_mph,
    decimals[12] AS wind_kph,
    try_cast(wholes[13] AS INT) AS wind_degree,
    f[14] AS wind_direction,
    decimals[15] AS pressure_mb,
    decimals[16] AS pressure_in,
    decimals[17] AS precip_mm,
    decimals[18] AS precip_in,
    try_cast(wholes[19] AS INT) AS humidity,
    try_cast(wholes[20] AS INT) AS cloud,
    decimals[21] AS feels_like_celsius,
    decimals[22] AS feels_like_fahrenheit,
    decimals[23] AS visibility_km,
    decimals[24] AS visibility_miles,
    decimals[25] AS uv_index,
    decimals[26] AS gust_mph,
    decimals[27] AS gust_kph,
    decimals[28] AS air_quality_carbon_monoxide,
    decimals[29] AS air_quality_ozone,
    decimals[30] AS air_quality_nitrogen_dioxide,
    decimals[31] AS air_quality_sulphur_dioxide,
    decimals[32] AS air_quality_pm2_5,
    decimals[33] AS air_quality_pm10,
    try_cast(wholes[34] AS INT) AS air_quality_us_epa_index,
    try_cast(wholes[35] AS INT) AS air_quality_gb_defra_index,
    f[36] AS sunrise,
    f[37] AS sunset,
    f[38] AS moonrise,
    f[39] AS moonset,
    f[40] AS moon_phase,
    try_cast(wholes[41] AS INT) AS moon_illumination
FROM numbers
