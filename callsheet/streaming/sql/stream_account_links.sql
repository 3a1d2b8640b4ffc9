SELECT crm_id, publisher_id, ifnull(match_method, 'unmatched') AS match_method
FROM {{live_accounts}}
LEFT JOIN (FROM {{account_matches stage_accounts=live_accounts}} WHERE is_confirmed) USING (crm_id)
