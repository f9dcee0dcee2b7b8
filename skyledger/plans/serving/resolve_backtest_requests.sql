-- uses: checked_backtests, backtest_selections
SELECT request_id, coalesce(rejection, CASE WHEN count(row_id) > 0 THEN 'ok' ELSE 'no_data' END) AS status,
    site_latitude, site_longitude, CASE WHEN rejection IS NULL THEN count(row_id) END AS records
FROM checked_backtests LEFT JOIN backtest_selections USING (request_id)
GROUP BY request_id, rejection, site_latitude, site_longitude
