SELECT date_trunc('month', newer.span_start)::DATE AS switch_month, older.mmp AS from_mmp,
       newer.mmp AS to_mmp, count(*) AS moves, count(DISTINCT publisher_id) AS publishers,
       ifnull(sum(downloads), 0)::BIGINT AS downloads
FROM {{install_spans}} newer
JOIN {{install_spans}} older USING (app_id, publisher_id)
LEFT JOIN {{platform_pivot}} USING (app_id)
WHERE older.recency_rank = newer.recency_rank + 1 AND older.mmp <> newer.mmp
GROUP BY ALL
