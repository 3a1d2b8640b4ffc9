SELECT publisher_id, crm_id, is_confirmed,
       row_number() OVER (
           PARTITION BY publisher_id, is_confirmed
           ORDER BY contains(lower(account_name), '(duplicate)') NULLS LAST,
                    list_position(['Customer', 'Partner', 'Churned', 'Prospect'], account_type) NULLS LAST,
                    active_arr DESC NULLS LAST,
                    last_activity_date DESC NULLS LAST,
                    crm_id
       ) AS record_rank
FROM {{account_matches}} JOIN {{stage_accounts}} USING (crm_id)
