WITH totals (check_name, found, expected) AS (
    SELECT 'app_count',
           (SELECT [count(*)::DECIMAL(38, 2)] FROM {{golden_apps}}),
           (SELECT [count(*)::DECIMAL(38, 2)] FROM {{stage_apps}})
    UNION ALL
    SELECT 'performance_totals',
           (SELECT [sum(revenue), sum(downloads), sum(users)] FROM {{golden_apps}}),
           (SELECT [sum(revenue), sum(downloads), sum(users)] FROM {{stage_performance}})
    UNION ALL
    SELECT 'arr_counted_once',
           (SELECT [sum(publisher_active_arr)] FROM {{golden_apps}}),
           (SELECT [sum(active_arr)] FROM {{publisher_crm}})
    UNION ALL
    SELECT 'merged_arr_is_survivors',
           (SELECT [sum(active_arr)] FROM {{publisher_crm}}),
           (SELECT [sum(active_arr)] FROM {{stage_accounts}} SEMI JOIN {{publisher_crm}} USING (crm_id))
), apps AS (
    SELECT publisher_id,
           list(COLUMNS(['downloads', 'users', 'revenue', 'publisher_active_arr', 'publisher_main_mmp']))
    FROM {{golden_apps}}
    GROUP BY publisher_id
), differences AS (
    SELECT count(*) FILTER (
               calls.app_count IS DISTINCT FROM len(apps.downloads)
               OR calls.publisher_active_arr IS DISTINCT FROM list_sum(apps.publisher_active_arr)
               OR calls.downloads <> list_sum(apps.downloads)
               OR calls.users <> list_sum(apps.users)
               OR calls.revenue <> list_sum(apps.revenue)
           ) AS list_metrics,
           count(*) FILTER (
               list_bool_or([vendor <> main_mmp FOR vendor IN apps.publisher_main_mmp])
           ) AS main_vendor_agrees
    FROM {{publisher_opportunities}} calls LEFT JOIN apps USING (publisher_id)
)
SELECT check_name, found[1]::DECIMAL(38, 2) AS found, expected[1]::DECIMAL(38, 2) AS expected,
       (totals.found IS DISTINCT FROM totals.expected)::BIGINT AS violations
FROM totals
UNION ALL BY NAME
FROM differences UNPIVOT (violations FOR check_name IN (list_metrics, main_vendor_agrees))
