-- (10000 * a + b / 2) // b is a / b in ten-thousandths, halves going up.
WITH scored AS (
    SELECT *,
           (10000 * (weight_parts * volume_wins + 2 * (all_parts - weight_parts) * revenue_wins)
               + all_parts * rivals) // (2 * all_parts * rivals) AS points
    FROM {{publisher_standings}}, {{settings}}
)
SELECT publisher_id,
       row_number() OVER (ORDER BY -points, -revenue, publisher_id) AS rank,
       points / 10000 AS performance_score,
       ((10000 * volume_wins + rivals) // (2 * rivals)) / 10000 AS volume_percentile,
       ((20000 * revenue_wins + rivals) // (2 * rivals)) / 10000 AS revenue_percentile,
       rank() OVER (ORDER BY -downloads) AS downloads_rank,
       rank() OVER (ORDER BY -users) AS users_rank,
       rank() OVER (ORDER BY -revenue) AS revenue_rank
FROM scored
