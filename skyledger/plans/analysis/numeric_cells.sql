UNPIVOT (
    SELECT row_id, COLUMNS(* EXCLUDE (
        row_id, country, location_name, timezone, last_updated, condition_text, wind_direction,
        sunrise, sunset, moonrise, moonset, moon_phase))::DOUBLE
    FROM observations
) ON COLUMNS(* EXCLUDE (row_id)) INTO NAME name VALUE value
