WITH best AS (
    SELECT * FROM {{shared_keys}} QUALIFY tier = min(tier) OVER (PARTITION BY crm_id)
), parents AS (
    SELECT DISTINCT crm_id, publisher_id, 3 AS tier
    FROM (FROM {{stage_accounts}} ANTI JOIN best USING (crm_id))
    JOIN (FROM {{stage_apps}} ANTI JOIN best USING (publisher_id))
        ON account_name_key = publisher_name_key || ' holdings'
)
SELECT crm_id, publisher_id, ['domain', 'name', 'possible'][tier] AS match_method,
       tier < 3 AS is_confirmed
FROM (FROM best UNION ALL FROM parents)
