SELECT publisher_id, new.crm_id, new.crm_match_method, new.crm_duplicate_count, new.account_type,
       new.account_owner, new.active_arr, new.possible_crm_id, new.sales_motion,
       old.crm_id AS old_crm_id, old.active_arr AS old_active_arr, old.sales_motion AS old_sales_motion
FROM {{crm_with_motion account_matches=reviewed_matches}} new
JOIN {{crm_with_motion}} old USING (publisher_id)
