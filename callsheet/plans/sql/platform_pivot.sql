WITH per_system AS (
    SELECT app_id, system, grouping(system) = 1 AS is_total,
           nullif(array_to_string(list_sort(list(system)), ', '), '') AS platforms,
           sum(downloads)::BIGINT AS downloads, sum(users)::BIGINT AS users, sum(revenue) AS revenue
    FROM {{stage_performance}}
    WHERE app_id IS NOT NULL
    GROUP BY app_id, ROLLUP (system)
)
SELECT total.app_id, total.platforms, total.downloads, total.users, total.revenue,
       ios.downloads AS ios_downloads, ios.users AS ios_users, ios.revenue AS ios_revenue,
       android.downloads AS android_downloads, android.users AS android_users,
       android.revenue AS android_revenue
FROM per_system total
LEFT JOIN per_system ios ON ios.app_id = total.app_id AND ios.system = 'iOS'
LEFT JOIN per_system android ON android.app_id = total.app_id AND android.system = 'Android'
WHERE total.is_total
