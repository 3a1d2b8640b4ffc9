WITH confirmed AS (
    FROM {{rank_duplicate_accounts}} WHERE is_confirmed
), issues (crm_id, issue, publisher_id, merge_into) AS (
    SELECT crm_id, 'holdings_to_confirm', publisher_id, NULL
    FROM {{stage_accounts}} ANTI JOIN confirmed USING (crm_id) LEFT JOIN {{account_matches}} USING (crm_id)
    WHERE ends_with(account_name_key, ' holdings')
    UNION ALL
    SELECT crm_id, 'placeholder_website', publisher_id, NULL
    FROM {{stage_accounts}} LEFT JOIN confirmed USING (crm_id)
    WHERE company_domain IS NULL OR ends_with(company_domain, '.example')
    UNION ALL
    SELECT confirmed.crm_id, 'duplicate_to_merge', publisher_id, merged.crm_id
    FROM confirmed JOIN {{publisher_crm}} merged USING (publisher_id)
    WHERE record_rank > 1
    UNION ALL
    SELECT crm_id, 'no_owner', publisher_id, NULL FROM {{publisher_crm}} WHERE account_owner IS NULL
)
SELECT DISTINCT ON (crm_id, issue) issues.*, account_name, active_arr
FROM issues JOIN {{stage_accounts}} USING (crm_id)
ORDER BY crm_id, issue, publisher_id
