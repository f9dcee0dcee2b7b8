-- uses: feed_readings
WITH versions AS (
    SELECT false AS from_feed, * FROM observations
    UNION ALL
    SELECT true, * EXCLUDE (file_name) FROM feed_readings
)
SELECT * EXCLUDE (from_feed, row_id),
    CASE WHEN NOT from_feed THEN 'kept' WHEN bool_and(from_feed) OVER same THEN 'inserted' ELSE 'updated' END AS merge_action
FROM versions
WHERE country IS NOT NULL AND location_name IS NOT NULL AND last_updated IS NOT NULL
WINDOW same AS (PARTITION BY country, location_name, last_updated)
QUALIFY row_number() OVER (same ORDER BY from_feed DESC, row_id DESC) = 1
