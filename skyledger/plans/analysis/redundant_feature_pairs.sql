-- uses: numeric_cells
SELECT x.name AS column_1, y.name AS column_2, count(*) AS pair_count,
    CASE WHEN min(x.value) < max(x.value) AND min(y.value) < max(y.value) THEN corr(x.value, y.value) END AS correlation,
    coalesce(abs(correlation) > 0.95, false) AS is_redundant
FROM numeric_cells x JOIN numeric_cells y ON x.row_id = y.row_id AND x.name < y.name
GROUP BY x.name, y.name
