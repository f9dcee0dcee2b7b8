WITH parsed AS (
    SELECT DISTINCT request_id, nullif(country, '') AS country, latitude, longitude,
        CASE WHEN regexp_full_match(start_date, '\d{4}-\d\d-\d\d') THEN try_cast(start_date AS DATE) END AS first_day,
        CASE WHEN end_date IS NULL THEN first_day
             ELSE CASE WHEN regexp_full_match(end_date, '\d{4}-\d\d-\d\d') THEN try_cast(end_date AS DATE) END END AS last_day
    FROM backtest_requests
), checked AS (
    SELECT *,
        CASE WHEN abs(latitude) > 90 OR abs(longitude) > 180 THEN 'bad_coordinates'
             WHEN country IS NULL AND (latitude IS NULL OR longitude IS NULL) THEN 'no_target'
             WHEN first_day IS NULL OR last_day IS NULL THEN 'bad_date'
             WHEN first_day < (SELECT min(last_updated)::DATE FROM observations)
               OR first_day > (SELECT max(last_updated)::DATE FROM observations) THEN 'out_of_range' END AS rejection
    FROM parsed
), sites AS (
    SELECT latitude AS site_latitude, longitude AS site_longitude, min(row_id) AS row_id FROM observations GROUP BY ALL
), closest AS (
    SELECT request_id, sites.*, sqrt((latitude - site_latitude) ^ 2 + (longitude - site_longitude) ^ 2) AS distance
    FROM checked, sites WHERE rejection IS NULL AND country IS NULL
    QUALIFY distance <= min(distance) OVER (PARTITION BY request_id) + 1e-9
)
SELECT request_id, rejection, country, first_day, last_day, site_latitude, site_longitude
FROM checked LEFT JOIN (FROM closest QUALIFY row_id = min(row_id) OVER (PARTITION BY request_id)) USING (request_id)
