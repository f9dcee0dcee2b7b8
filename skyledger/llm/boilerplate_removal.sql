WITH lines AS (
    SELECT *, trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS bare
    FROM (
        SELECT doc_id, source, unnest(string_split(text, chr(10))) AS line,
               generate_subscripts(string_split(text, chr(10)), 1) AS line_number
        FROM documents
    )
), judged AS (
    SELECT *, bare <> '' AND count(DISTINCT source) OVER (PARTITION BY bare) >= 10 AS is_boilerplate FROM lines
)
SELECT doc_id, count(line) AS n_lines, count(line) FILTER (WHERE is_boilerplate) AS n_lines_removed,
       CASE WHEN count(line) > 0
            THEN coalesce(string_agg(line, chr(10) ORDER BY line_number) FILTER (WHERE NOT is_boilerplate), '')
       END AS text
FROM documents LEFT JOIN judged USING (doc_id)
GROUP BY doc_id
