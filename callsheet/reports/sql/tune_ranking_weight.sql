-- Compares every won deal with every lost one.
WITH weights AS (
    SELECT unnest(range(0, 101, 10))::INTEGER AS weight_pct
), scored AS (
    SELECT weight_pct, outcome,
           (10000 * (weight_pct * volume_wins + 2 * (100 - weight_pct) * revenue_wins) + 100 * rivals)
               // (200 * rivals) AS points
    FROM {{dated_deals}}
    JOIN {{publisher_standings listed_publishers=judged_publishers}} USING (publisher_id), weights
), duels AS (
    SELECT weight_pct, sum(sign(winner.points - loser.points) + 1) / (2 * count(*)) AS auc
    FROM scored winner JOIN scored loser USING (weight_pct)
    WHERE winner.outcome = 'Won' AND loser.outcome = 'Lost'
    GROUP BY ALL
)
SELECT weight_pct, count(*) FILTER (outcome = 'Won') AS won, count(*) FILTER (outcome = 'Lost') AS lost,
       auc, row_number() OVER (ORDER BY auc DESC, abs(weight_pct - 50), weight_pct) = 1 AS is_best
FROM weights LEFT JOIN scored USING (weight_pct) LEFT JOIN duels USING (weight_pct)
GROUP BY weight_pct, auc
