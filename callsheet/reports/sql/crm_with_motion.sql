SELECT crm.*,
       ifnull(due_motion, if(possible_crm_id IS NULL, 'new_business', 'verify_crm_account')) AS sales_motion
FROM {{publisher_crm}} crm LEFT JOIN {{motion_rules}} USING (account_type)
