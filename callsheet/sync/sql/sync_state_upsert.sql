FROM crm_sync_state ANTI JOIN {{accepted_updates}} ON id = crm_id
UNION ALL
SELECT crm_id, payload_hash, TIMESTAMP '2026-09-14 06:00:00'
FROM {{sync_changes}} SEMI JOIN {{accepted_updates}} ON id = crm_id
