SELECT column_name, value
FROM (
    SELECT COLUMNS(* EXCLUDE (
        row_id, country, location_name, timezone, last_updated, condition_text, wind_direction,
        sunrise, sunset, moonrise, moonset, moon_phase))::DOUBLE
    FROM observations
) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
