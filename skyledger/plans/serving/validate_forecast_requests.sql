-- uses: checked_requests
SELECT request_id, start_day, violations, is_valid FROM checked_requests
