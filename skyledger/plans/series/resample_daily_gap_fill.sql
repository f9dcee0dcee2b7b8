-- uses: prepare_observations
WITH numbers AS (
    SELECT last_updated::DATE AS obs_date, * EXCLUDE (
        row_id, location_name, timezone, last_updated, condition_text, wind_direction,
        sunrise, sunset, moonrise, moonset, moon_phase)
    FROM prepare_observations WHERE country IS NOT NULL AND last_updated IS NOT NULL
), means AS (
    SELECT country, obs_date, avg(COLUMNS(* EXCLUDE (country, obs_date))) FROM numbers GROUP BY country, obs_date
), dates AS (
    SELECT country, obs_date, lead(obs_date, 1, obs_date + 1) OVER (PARTITION BY country ORDER BY obs_date) AS next_date
    FROM means
), sources AS (
    SELECT country, obs_date + step AS day, step > 0 AS is_filled, unnest([obs_date, next_date]) AS source_date,
        unnest([1 - step / (next_date - obs_date), step / (next_date - obs_date)]) AS weight
    FROM dates JOIN (VALUES (0), (1), (2)) steps(step) ON obs_date + step < next_date
), blended AS (
    SELECT s.country, day AS obs_date, is_filled, sum(weight * COLUMNS(m.* EXCLUDE (country, obs_date)))
    FROM sources s JOIN means m ON m.country = s.country AND m.obs_date = s.source_date
    GROUP BY s.country, day, is_filled
)
SELECT * FROM blended WHERE COLUMNS(*) IS NOT NULL
