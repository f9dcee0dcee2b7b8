SELECT *, count(*) OVER same - 1 AS dropped_rows
FROM observations
WINDOW same AS (PARTITION BY country, last_updated)
QUALIFY row_id = min(row_id) OVER same
