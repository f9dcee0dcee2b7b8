-- uses: feed_readings
SELECT * EXCLUDE (line_id) FROM feed_readings
