WITH states AS (
    SELECT DISTINCT ON (crm_id, updated_at)
           *, if(change_kind = 'upsert', [account_type, active_arr::VARCHAR, account_owner], NULL) AS state
    FROM {{staged_changes}}
    ORDER BY crm_id, updated_at, change_id DESC
), turns AS (
    FROM states QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY crm_id ORDER BY updated_at)
)
SELECT crm_id, count(state) OVER life AS version_no, account_type, active_arr, account_owner,
       updated_at AS valid_from, lead(updated_at) OVER life AS valid_to
FROM turns
WINDOW life AS (PARTITION BY crm_id ORDER BY updated_at)
QUALIFY state IS NOT NULL
