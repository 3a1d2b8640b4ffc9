WITH publishers AS (
    SELECT list_distinct(list(publisher_arr_repeated)) AS arrs, sum(publisher_active_arr) AS summed_arr,
           count(*) FILTER (is_publisher_primary_row) AS primary_rows,
           list_distinct(list(publisher_main_mmp)) AS main_vendors,
           list_distinct(list(current_mmp)) AS vendors,
           list_distinct(list(crm_sdk_mismatch)) AS flags,
           ifnull(max(account_type), max(possible_account_type)) AS crm_type,
           max(is_on_home) AS any_on_home, max(previous_mmp IS NOT DISTINCT FROM home) AS any_from_home
    FROM {{golden_apps}}, {{settings}}
    GROUP BY publisher_id
), verdicts AS (
    SELECT unnest(map_entries(MAP {
        'repeated_arr': len(arrs) <= 1 AND arrs[1] IS NOT DISTINCT FROM summed_arr,
        'one_primary_row': primary_rows = 1,
        'one_main_vendor': len(main_vendors) = 1 AND list_has_all(vendors, main_vendors),
        'mismatch_flag': len(flags) <= 1 AND flags[1] IS NOT DISTINCT FROM due_flag
    }), recursive := true)
    FROM publishers LEFT JOIN {{mismatch_rules}} USING (crm_type, any_on_home, any_from_home)
    UNION ALL
    SELECT 'one_contract',
           list_unique(list(contract_start_date)) <= 1 AND list_unique(list(next_renewal_date)) <= 1
           AND min(current_mmp_install_date) >= min(contract_start_date)
    FROM {{golden_apps}}
    GROUP BY publisher_id, current_mmp
)
SELECT key AS check_name, count(*) AS checked, count(*) FILTER (NOT value) AS violations
FROM verdicts
GROUP BY key
