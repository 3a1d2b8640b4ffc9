-- One row per record of a day's payload and field.
SELECT today, crm_id, field_name, value
FROM (SELECT today, crm_id, COLUMNS(payload.* EXCLUDE (crm_id))::VARCHAR FROM {{sync_payload}} payload, {{settings}})
UNPIVOT INCLUDE NULLS (value FOR field_name IN (COLUMNS(* EXCLUDE (today, crm_id))))
