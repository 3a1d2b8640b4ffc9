SELECT rank, signal, sales_motion, crm_sdk_mismatch, publisher_id, publisher_name, publisher_domain,
       account_owner, account_type, territory, crm_id, crm_match_method,
       active_arr AS publisher_active_arr, COLUMNS('^possible_(crm_account|account|active)'),
       performance_score, COLUMNS('_percentile$'), downloads, users, revenue, COLUMNS('_rank$'),
       app_count, vendors.* EXCLUDE (publisher_id), home_app_count, is_recent_switcher,
       switches.* EXCLUDE (publisher_id), apps_switched_recently, is_approaching_renewal,
       next_renewal_date, next_renewal_date - today AS days_to_renewal,
       next_renewal_date - window_days AS renewal_window_opens, next_renewal_mmp,
       main_mmp_next_renewal_date, apps_renewing_in_window, today AS as_of_date
FROM {{publisher_scores}}
JOIN {{publisher_signals}} USING (publisher_id)
JOIN {{publisher_rollup}} USING (publisher_id)
JOIN {{publisher_crm}} USING (publisher_id)
JOIN {{crm_sdk_mismatch}} USING (publisher_id)
JOIN {{publisher_main_vendor}} vendors USING (publisher_id)
LEFT JOIN {{latest_switch}} switches USING (publisher_id),
{{settings}}
