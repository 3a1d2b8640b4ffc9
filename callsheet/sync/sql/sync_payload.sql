WITH accounts AS (
    SELECT crm_id, list(crm_sdk_mismatch) AS flags, list(current_mmp) AS vendors,
           list(next_renewal_date) AS renewals, list(switch_date) AS switches
    FROM {{golden_apps}}
    WHERE crm_id IS NOT NULL
    GROUP BY crm_id
), best_listed AS (
    SELECT DISTINCT ON (crm_id) crm_id, signal, sales_motion, rank, main_mmp
    FROM {{publisher_opportunities}}
    ORDER BY crm_id, rank
)
SELECT crm_id, signal, sales_motion, list_min(flags) AS crm_sdk_mismatch, rank AS priority_rank,
       nullif(array_to_string(list_sort(list_distinct(vendors)), ', '), '') AS current_mmps,
       main_mmp, list_min(renewals) AS next_renewal_date, list_max(switches) AS last_switch_date,
       len(vendors) AS app_count,
       len([vendor FOR vendor IN vendors IF vendor = home]) AS home_app_count
FROM accounts LEFT JOIN best_listed USING (crm_id), {{settings}}
