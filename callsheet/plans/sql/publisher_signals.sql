SELECT publisher_id, signal,
       ifnull(due_motion, if(possible_crm_id IS NULL, 'new_business', 'verify_crm_account')) AS sales_motion,
       apps_switched_recently::BOOLEAN AS is_recent_switcher,
       apps_renewing_in_window::BOOLEAN AS is_approaching_renewal
FROM {{product_signals}}
JOIN {{publisher_crm}} USING (publisher_id)
LEFT JOIN {{motion_rules}} USING (account_type)
