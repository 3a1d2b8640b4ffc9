-- The payload, and a record of nulls for each account that was sent one but is no longer linked.
FROM {{sync_payload}}
UNION ALL BY NAME
SELECT crm_id FROM {{sent_state}} ANTI JOIN {{sync_payload}} USING (crm_id)
