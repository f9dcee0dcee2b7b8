WITH split AS (
    SELECT file_name, raw_line, line_id,
        CASE WHEN regexp_full_match(raw_line || ',', '(("([^"]|"")*"|[^,"]*),)*') THEN
            [CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END
             FOR field IN regexp_extract_all(raw_line || ',', '("(?:[^"]|"")*"|[^,"]*),', 1)]
        END AS fields
    FROM feed_lines WHERE raw_line != ''
), headers AS (
    SELECT file_name, raw_line AS header, fields AS names FROM split
    QUALIFY line_id = min(line_id) OVER (PARTITION BY file_name)
), cells AS (
    SELECT file_name, generate_subscripts(fields, 1) AS column_position, unnest(fields) AS field
    FROM split JOIN headers USING (file_name)
    WHERE raw_line != header AND len(fields) = len(names)
), tallies AS (
    SELECT file_name, column_position, column_name,
        count(*) FILTER (field IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'NULL', 'null', 'None')) AS missing_count,
        count(field) - missing_count AS value_count,
        MAP {
            'bigint': count(try_cast(field AS BIGINT)) FILTER (regexp_full_match(field, '-?\d+')),
            'double': count(*) FILTER (regexp_full_match(field, '-?\d+(\.\d+)?')),
            'timestamp_ntz': count(try_strptime(field, '%Y-%m-%d %H:%M'))
                FILTER (regexp_full_match(field, '\d{4}-\d\d-\d\d \d\d:\d\d') AND field NOT LIKE '0000%'),
            'string': value_count
        } AS fitting
    FROM (SELECT file_name, generate_subscripts(names, 1) AS column_position, unnest(names) AS column_name FROM headers)
    LEFT JOIN cells USING (file_name, column_position)
    GROUP BY file_name, column_position, column_name
)
SELECT file_name, column_position::INT AS column_position, column_name,
    if(value_count = 0, 'double', [t FOR t IN map_keys(fitting) IF fitting[t] = value_count][1]) AS strict_type,
    if(value_count = 0, 'double', [t FOR t IN map_keys(fitting) IF 10 * fitting[t] >= 9 * value_count][1]) AS inferred_type,
    value_count, missing_count, value_count - fitting[inferred_type] AS misfit_count
FROM tallies
