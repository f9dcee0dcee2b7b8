UNPIVOT (SELECT row_id, COLUMNS(* EXCLUDE (row_id)) IS NULL FROM observations)
ON COLUMNS(* EXCLUDE (row_id)) INTO NAME column_name VALUE is_missing
