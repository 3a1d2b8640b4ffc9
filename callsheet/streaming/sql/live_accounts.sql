-- The accounts that are left once every change has been applied.
WITH versions AS (
    SELECT *, 'upsert' AS change_kind FROM {{stage_accounts}} UNION ALL BY NAME FROM {{staged_changes}}
)
FROM versions
QUALIFY row_number() OVER (PARTITION BY crm_id ORDER BY updated_at DESC NULLS LAST, change_id DESC) = 1
    AND change_kind = 'upsert'
