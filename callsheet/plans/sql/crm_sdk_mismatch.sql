WITH usage AS (
    SELECT publisher_id, max(is_on_home) AS any_on_home,
           max(previous_mmp IS NOT DISTINCT FROM home) AS any_from_home
    FROM {{app_switches}} JOIN {{stage_apps}} USING (app_id), {{settings}}
    GROUP BY ALL
)
SELECT publisher_id, crm_type, due_flag AS crm_sdk_mismatch
FROM (SELECT publisher_id, ifnull(account_type, possible_account_type) AS crm_type FROM {{publisher_crm}})
LEFT JOIN usage USING (publisher_id)
LEFT JOIN {{mismatch_rules}} USING (crm_type, any_on_home, any_from_home)
