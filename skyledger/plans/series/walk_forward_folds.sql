-- uses: series_features
WITH numbered AS (
    SELECT country, obs_date, row_number() OVER (PARTITION BY country ORDER BY obs_date) AS i,
        count(*) OVER (PARTITION BY country) AS n
    FROM series_features
), folded AS (
    SELECT *, n // 6 AS test_size, n - (6 - fold) * test_size AS train_size
    FROM (SELECT *, unnest([1, 2, 3, 4, 5]) AS fold FROM numbered WHERE n >= 6)
)
SELECT country, fold, train_size, test_size, min(obs_date) AS train_start,
    max(obs_date) FILTER (i <= train_size) AS train_end, min(obs_date) FILTER (i > train_size) AS test_start,
    max(obs_date) AS test_end
FROM folded WHERE i <= train_size + test_size
GROUP BY ALL
