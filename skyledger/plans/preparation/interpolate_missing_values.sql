WITH placed AS (
    SELECT * EXCLUDE (country, location_name, last_updated), epoch_us(last_updated) AS micros,
           (country, location_name, IF(country || location_name IS NULL OR micros IS NULL, row_id, NULL)) AS series
    FROM observations
), number_cells AS (
    FROM (
        SELECT * EXCLUDE (timezone, condition_text, wind_direction, sunrise, sunset, moonrise, moonset, moon_phase)
        FROM placed
    ) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (row_id, series, micros))))
), text_cells AS (
    FROM placed UNPIVOT INCLUDE NULLS (cell FOR column_name IN (
        timezone, condition_text, wind_direction, sunrise, sunset, moonrise, moonset, moon_phase
    ))
), neighbours AS (
    SELECT *, lag(IF(cell IS NULL, NULL, {'micros': micros, 'cell': cell}) IGNORE NULLS) OVER in_order AS earlier,
           lead(IF(cell IS NULL, NULL, {'micros': micros, 'cell': cell}) IGNORE NULLS) OVER in_order AS later
    FROM number_cells
    WINDOW in_order AS (PARTITION BY series, column_name ORDER BY micros, row_id)
), numbers AS (
    SELECT row_id, column_name, cell IS NULL AS was_null, coalesce(
        cell,
        IF(starts_with(column_name, 'air_quality'), avg(cell) OVER (PARTITION BY column_name), NULL),
        earlier.cell + (later.cell - earlier.cell) * (micros - earlier.micros) / nullif(later.micros - earlier.micros, 0),
        earlier.cell,
        later.cell
    ) AS filled
    FROM neighbours
), texts AS (
    SELECT row_id, column_name, cell IS NULL AS was_null,
           coalesce(cell, lag(cell IGNORE NULLS) OVER in_order, lead(cell IGNORE NULLS) OVER in_order) AS filled
    FROM text_cells
    WINDOW in_order AS (PARTITION BY series, column_name ORDER BY micros, row_id)
), changes AS (
    SELECT row_id, count(*) FILTER (WHERE was_null AND filled IS NOT NULL) AS filled_cells
    FROM (FROM numbers UNION ALL FROM texts)
    GROUP BY row_id
)
(FROM observations LIMIT 0)
UNION ALL BY NAME
FROM (SELECT row_id, country, location_name, last_updated FROM observations)
JOIN (PIVOT numbers ON column_name USING any_value(filled) GROUP BY row_id) USING (row_id)
JOIN (PIVOT texts ON column_name USING any_value(filled) GROUP BY row_id) USING (row_id)
JOIN changes USING (row_id)
