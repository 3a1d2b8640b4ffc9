SELECT today AS as_of_date, app_id, app_name, app_domain, app_category,
       publisher_id, publisher_name, publisher_domain,
       measures.* EXCLUDE (app_id),
       main_mmp AS publisher_main_mmp,
       state.* EXCLUDE (app_id),
       COLUMNS('^crm_(id|account|match|duplicate)'), account_type, account_owner, territory,
       last_activity_date, publisher_active_arr, is_publisher_primary_row, publisher_arr_repeated,
       crm_sdk_mismatch, COLUMNS('^possible_(crm|account)')
FROM {{stage_apps}}
JOIN {{allocate_arr}} USING (app_id, publisher_id)
JOIN {{publisher_crm}} USING (publisher_id)
JOIN {{crm_sdk_mismatch}} USING (publisher_id)
LEFT JOIN {{publisher_main_vendor}} USING (publisher_id)
LEFT JOIN {{stage_categories}} USING (app_id)
LEFT JOIN {{platform_pivot}} measures USING (app_id)
LEFT JOIN {{app_vendor_state}} state USING (app_id),
{{settings}}
