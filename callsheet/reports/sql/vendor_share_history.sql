SELECT month_end, mmp, count(*) AS apps, count(DISTINCT publisher_id) AS publishers,
       ifnull(sum(downloads), 0)::BIGINT AS downloads,
       count(*) / sum(count(*)) OVER (PARTITION BY month_end) AS app_share
FROM {{month_end_vendors}} LEFT JOIN {{platform_pivot}} USING (app_id)
GROUP BY month_end, mmp
