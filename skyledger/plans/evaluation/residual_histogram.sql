-- uses: forecast_actual_pairs
WITH spanned AS (
    SELECT error, horizon, lo - 0.5 * (lo = hi)::INT AS lo, hi + 0.5 * (lo = hi)::INT AS hi
    FROM (SELECT *, min(error) OVER () AS lo, max(error) OVER () AS hi FROM forecast_actual_pairs WHERE error IS NOT NULL)
), bins AS (
    SELECT unnest(range(50)) AS bin_index, lo, hi FROM (SELECT DISTINCT lo, hi FROM spanned)
)
SELECT bin_index, b.lo + bin_index * (b.hi - b.lo) / 50 AS bin_from, b.lo + (bin_index + 1) * (b.hi - b.lo) / 50 AS bin_to,
    count(error) AS records, avg(horizon) AS mean_horizon
FROM bins b LEFT JOIN spanned v ON bin_index = least(49, floor(50 * (error - v.lo) / (v.hi - v.lo) + 1e-9))
GROUP BY ALL
