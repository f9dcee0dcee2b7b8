-- uses: clean_observations
WITH sides AS (
    SELECT 'before' AS side, country, condition_text FROM observations
    UNION ALL
    SELECT 'after', country, condition_text FROM clean_observations
), ranked AS (
    SELECT side, column_name, text_value, count(*) AS records,
        row_number() OVER (PARTITION BY side, column_name ORDER BY records DESC, text_value) AS place
    FROM (UNPIVOT sides ON country, condition_text INTO NAME column_name VALUE text_value)
    GROUP BY side, column_name, text_value
)
SELECT column_name, text_value, coalesce(b.records, 0) AS records_before, coalesce(a.records, 0) AS records_after,
    b.place AS rank_before, a.place AS rank_after
FROM (FROM ranked WHERE side = 'before') b FULL JOIN (FROM ranked WHERE side = 'after') a USING (column_name, text_value)
