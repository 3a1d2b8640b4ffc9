-- Distinct, usable CRM changes with their account fields staged.
SELECT crm_id, account_name, website_raw, domain_key AS company_domain,
       name_key AS account_name_key, type AS account_type, active_arr::BIGINT AS active_arr,
       last_activity_date::DATE AS last_activity_date, territory, account_owner, updated_at,
       change_id, change_kind, merged_into
FROM (
    SELECT DISTINCT change_id, change_kind, updated_at, nullif(raw.website, '') AS website_raw,
           nullif(trim(COLUMNS(* EXCLUDE (change_id, change_kind, updated_at, received_at))), '')
    FROM {{change_feed}} raw
)
JOIN {{company_keys company_fields=changed_company_fields}} ON record_id = change_id
WHERE change_kind IN ('upsert', 'delete', 'merge') AND crm_id IS NOT NULL
