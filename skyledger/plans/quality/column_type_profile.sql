-- uses: missing_values_by_column
SELECT CASE column_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
            ELSE lower(column_type) END AS data_type,
    count(*) AS column_count, count(*) FILTER (missing_count > 0) AS incomplete_columns,
    sum(missing_count)::BIGINT AS missing_cells, avg(missing_pct) AS missing_pct
FROM missing_values_by_column JOIN (DESCRIBE observations) USING (column_name)
GROUP BY column_type
