-- What each of the CRM's accounts should show: its payload record, or nulls without one.
SELECT id AS crm_id, payload.* EXCLUDE (crm_id)
FROM crm_sync_target LEFT JOIN {{sync_payload}} payload ON id = crm_id
