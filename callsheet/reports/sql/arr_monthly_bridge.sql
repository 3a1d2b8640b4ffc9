WITH levels AS (
    SELECT day, ifnull(active_arr, 0) AS closing,
           lag(closing) OVER (PARTITION BY publisher_id ORDER BY day) AS opening
    FROM (SELECT DISTINCT publisher_id, day FROM {{stage_apps}}, {{past_month_ends}})
    LEFT JOIN {{past_links}} USING (publisher_id, day)
)
SELECT day AS month_end,
       CASE WHEN opening = closing THEN 'unchanged'
            WHEN opening = 0 THEN 'new'
            WHEN closing = 0 THEN 'lost'
            WHEN closing > opening THEN 'expansion'
            ELSE 'contraction'
       END AS movement,
       count(*) AS publishers, sum(opening)::BIGINT AS opening_arr,
       sum(closing)::BIGINT AS closing_arr, sum(closing - opening)::BIGINT AS arr_change
FROM levels
WHERE opening IS NOT NULL AND (opening <> 0 OR closing <> 0)
GROUP BY month_end, movement
