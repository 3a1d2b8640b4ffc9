SELECT mmp, count(*) AS rollouts, count(*) FILTER (spread <= 45) AS within_45_days,
       median(spread) AS median_spread_days, max(spread) AS max_spread_days
FROM (
    SELECT mmp, max(span_start) - min(span_start) AS spread
    FROM {{install_spans}}
    WHERE recency_rank = 1
    GROUP BY publisher_id, mmp
    HAVING count(*) > 1
)
GROUP BY ROLLUP (mmp)
HAVING count(*) > 0
