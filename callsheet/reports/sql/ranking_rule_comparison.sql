-- Weights are in sixths.
WITH ranks AS (
    SELECT publisher_id, sixths, row_number() OVER (
        PARTITION BY sixths
        ORDER BY (10000 * (sixths * volume_wins + 2 * (6 - sixths) * revenue_wins) + 6 * rivals)
                     // (12 * rivals) DESC,
                 -revenue, publisher_id
    ) AS rank
    FROM {{publisher_standings}}, unnest([0, 3, 4, 6]) weights (sixths)
)
SELECT publisher_id, max(rank) FILTER (sixths = 3) AS rank_balanced,
       max(rank) FILTER (sixths = 0) AS rank_revenue_only,
       max(rank) FILTER (sixths = 6) AS rank_volume_only,
       max(rank) FILTER (sixths = 4) AS rank_three_metrics,
       greatest(max(rank) - rank_balanced, rank_balanced - min(rank)) AS largest_shift
FROM ranks
GROUP BY publisher_id
