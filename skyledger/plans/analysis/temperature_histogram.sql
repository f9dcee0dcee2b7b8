WITH spanned AS (
    SELECT t, lo - 0.5 * (lo = hi)::INT AS lo, hi + 0.5 * (lo = hi)::INT AS hi
    FROM (SELECT temperature_celsius AS t, min(t) OVER () AS lo, max(t) OVER () AS hi FROM observations WHERE t IS NOT NULL)
), bins AS (
    SELECT unnest(range(50)) AS bin_index, lo, hi FROM (SELECT DISTINCT lo, hi FROM spanned)
)
SELECT bin_index, b.lo + bin_index * (b.hi - b.lo) / 50 AS bin_from, b.lo + (bin_index + 1) * (b.hi - b.lo) / 50 AS bin_to,
    count(t) AS records
FROM bins b LEFT JOIN spanned v ON bin_index = least(49, floor(50 * (t - v.lo) / (v.hi - v.lo) + 1e-9))
GROUP BY ALL
