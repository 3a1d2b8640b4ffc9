WITH attributes (app_id, filter_name, filter_value) AS (
    SELECT app_id, 'current_mmp', current_mmp FROM {{golden_apps}}
    UNION SELECT app_id, 'app_category', app_category FROM {{golden_apps}}
    UNION SELECT app_id, 'platform', system FROM {{stage_performance}}
    UNION SELECT app_id, 'account_size', 'above_100000' FROM {{golden_apps}} WHERE publisher_arr_repeated > 100000
), matched AS (
    SELECT filter_name, filter_value, publisher_id, count(*) AS apps
    FROM attributes JOIN {{stage_apps}} USING (app_id)
    WHERE filter_value IS NOT NULL
    GROUP BY ALL
)
SELECT filter_name, filter_value, sum(apps)::BIGINT AS apps, count(*) AS publishers,
       sum(active_arr)::BIGINT AS arr
FROM matched JOIN {{publisher_crm}} USING (publisher_id)
GROUP BY ALL
