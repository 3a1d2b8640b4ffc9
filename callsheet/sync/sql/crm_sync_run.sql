FROM crm_sync_target ANTI JOIN {{accepted_updates}} USING (id)
UNION ALL BY NAME
SELECT account_owner, sales_stage, notes, updates.*
FROM crm_sync_target JOIN {{accepted_updates}} updates USING (id)
