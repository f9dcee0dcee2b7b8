-- uses: feed_readings
WITH readings AS (
    SELECT 'stored' AS origin, row_id AS source_id, condition_text FROM observations
    UNION ALL
    SELECT 'feed', line_id, condition_text FROM feed_readings
), trimmed AS (
    SELECT DISTINCT condition_text, regexp_replace(condition_text, '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g') AS text
    FROM readings
), labels AS (
    SELECT condition_text, array_to_string([
        CASE WHEN i > 1 AND regexp_matches(text[i - 1], '[\p{Lu}\p{Ll}\p{Lt}]') THEN lower(text[i]) ELSE upper(text[i]) END
        FOR i IN range(1, length(text) + 1)], '') AS label
    FROM trimmed WHERE text != ''
), vocabulary AS (
    SELECT label, row_number() OVER (ORDER BY label) - 1 AS slot
    FROM (SELECT DISTINCT label FROM observations JOIN labels USING (condition_text))
)
SELECT origin, source_id, label, coalesce(slot, known + (label IS NULL)::INT)::INT AS slot, (known + 2)::INT AS vector_size
FROM readings LEFT JOIN labels USING (condition_text) LEFT JOIN vocabulary USING (label),
    (SELECT count(*) AS known FROM vocabulary)
