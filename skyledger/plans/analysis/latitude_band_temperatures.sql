WITH located AS (
    SELECT *, min(latitude) OVER () AS lo, max(latitude) OVER () AS hi FROM observations WHERE latitude IS NOT NULL
), bands AS (
    SELECT unnest(range(18)) AS band_index, lo, hi FROM (SELECT DISTINCT lo, hi FROM located)
)
SELECT band_index, b.lo + band_index * (b.hi - b.lo) / 18 AS band_from, b.lo + (band_index + 1) * (b.hi - b.lo) / 18 AS band_to,
    count(row_id) AS records, avg(temperature_celsius) AS temp_mean
FROM bands b LEFT JOIN located r ON band_index = greatest(0, ceil(18 * (latitude - r.lo) / nullif(r.hi - r.lo, 0) - 1e-9) - 1)
GROUP BY ALL
