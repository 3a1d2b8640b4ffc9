SELECT crm_id, account_name, website_raw, domain_key AS company_domain,
       name_key AS account_name_key, type AS account_type, active_arr::BIGINT AS active_arr,
       last_activity_date::DATE AS last_activity_date, territory, account_owner
FROM (
    SELECT nullif(trim(COLUMNS(*)), ''), raw.crm_id AS record_id, nullif(raw.website, '') AS website_raw
    FROM crm_accounts raw
)
JOIN {{company_keys}} USING (record_id)
WHERE side = 'account'
