-- uses: feed_readings
SELECT DISTINCT * EXCLUDE (line_id, file_name) FROM feed_readings
