WITH pairs (metric_a, metric_b) AS (
    VALUES ('downloads', 'users'), ('downloads', 'revenue'), ('users', 'revenue')
), ranked AS (
    SELECT *,
           rank() OVER by_a + count(*) OVER by_a AS twice_rank_a,
           rank() OVER by_b + count(*) OVER by_b AS twice_rank_b
    FROM (
        SELECT pairs.*, if(metric_a = 'users', users, downloads) AS a,
               if(metric_b = 'users', users, revenue) AS b
        FROM pairs, {{publisher_rollup}}
    )
    WHERE a IS NOT NULL AND b IS NOT NULL
    WINDOW by_a AS (PARTITION BY metric_a, metric_b ORDER BY a),
           by_b AS (PARTITION BY metric_a, metric_b ORDER BY b)
)
SELECT metric_a, metric_b, count(a) AS publishers, nullif(corr(a, b), 'NaN') AS pearson,
       nullif(corr(twice_rank_a, twice_rank_b), 'NaN') AS spearman
FROM pairs LEFT JOIN ranked USING (metric_a, metric_b)
GROUP BY ALL
