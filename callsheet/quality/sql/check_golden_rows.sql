-- Each rule is stated as what must hold; a row breaks it where that is false.
WITH verdicts AS (
    SELECT unnest(map_entries(MAP {
        'platforms_add_up':
            downloads - ifnull(ios_downloads, 0) = ifnull(android_downloads, 0)
            AND revenue - ifnull(ios_revenue, 0) = ifnull(android_revenue, 0),
        'arr_on_primary_only': is_publisher_primary_row OR publisher_active_arr IS NULL,
        'match_method_valid':
            list_contains(if(crm_id IS NULL, ['unmatched'], ['domain', 'name']), crm_match_method),
        'vendor_and_renewal':
            current_mmp IS NOT NULL AND next_renewal_date >= as_of_date
            AND next_renewal_date <= as_of_date + INTERVAL 12 MONTH
            AND next_renewal_date > contract_start_date
            AND current_mmp_install_date >= contract_start_date,
        'window_flag': is_in_renewal_window = (days_to_renewal <= window_days),
        'single_install_no_switch': mmp_count <> 1 OR NOT has_switched_mmp
    }), recursive := true)
    FROM {{golden_apps}}, {{settings}}
    UNION ALL
    SELECT unnest(map_entries(MAP {
        'possible_excludes_confirmed': crm_id IS NULL OR possible_crm_id IS NULL,
        'duplicate_never_wins': NOT contains(lower(crm_account_name), '(duplicate)')
    }), recursive := true)
    FROM {{publisher_crm}}
)
SELECT key AS check_name, count(*) AS checked, count(*) FILTER (NOT value) AS violations
FROM verdicts
GROUP BY key
