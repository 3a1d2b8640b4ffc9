WITH scored AS (
    SELECT day, publisher_id, signal, dated.next_renewal_date, revenue,
           greatest(count(*) OVER (PARTITION BY day) - 1, 1) AS rivals,
           rank() OVER (PARTITION BY day ORDER BY downloads) + rank() OVER (PARTITION BY day ORDER BY users)
               + 2 * rank() OVER (PARTITION BY day ORDER BY revenue) - 4 AS wins,
           (10000 * wins + 2 * rivals) // (4 * rivals) AS points
    FROM {{product_signals publisher_rollup=dated_rollup}} dated
    JOIN {{publisher_rollup}} USING (publisher_id)
    WHERE signal IS NOT NULL
)
SELECT day AS as_of_date, publisher_id,
       row_number() OVER (PARTITION BY day ORDER BY -points, -revenue, publisher_id) AS rank,
       scored.signal, sales_motion, points / 10000 AS performance_score, next_renewal_date
FROM scored JOIN {{publisher_signals}} USING (publisher_id)
