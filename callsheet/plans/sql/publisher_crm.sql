WITH gathered AS (
    SELECT publisher_id, is_confirmed,
           list(account ORDER BY record_rank)[1] AS best,
           list(crm_id ORDER BY record_rank)[2:] AS other_ids,
           (list(account_owner ORDER BY last_activity_date DESC, crm_id DESC)
               FILTER (account_owner IS NOT NULL AND last_activity_date IS NOT NULL))[1] AS owner,
           min(match_method) AS method, max(last_activity_date) AS last_active, max(active_arr) AS arr
    FROM {{rank_duplicate_accounts}}
    JOIN {{account_matches}} USING (publisher_id, crm_id, is_confirmed)
    JOIN {{stage_accounts}} account USING (crm_id)
    GROUP BY ALL
), sides AS (
    SELECT publisher_id,
           first(gathered) FILTER (is_confirmed) AS sure,
           first(gathered) FILTER (NOT is_confirmed) AS maybe
    FROM {{stage_apps}} LEFT JOIN gathered USING (publisher_id)
    GROUP BY publisher_id
)
SELECT publisher_id, sure.best.crm_id AS crm_id, sure.best.account_name AS crm_account_name,
       ifnull(sure.method, 'unmatched') AS crm_match_method,
       ifnull(len(sure.other_ids), 0) AS crm_duplicate_count,
       nullif(array_to_string(list_sort(sure.other_ids), ', '), '') AS crm_duplicate_ids,
       sure.best.account_type AS account_type, sure.owner AS account_owner,
       sure.best.territory AS territory, sure.last_active AS last_activity_date,
       sure.arr AS active_arr, maybe.best.crm_id AS possible_crm_id,
       maybe.best.account_name AS possible_crm_account_name,
       maybe.best.account_type AS possible_account_type,
       maybe.owner AS possible_account_owner, maybe.arr AS possible_active_arr
FROM sides
