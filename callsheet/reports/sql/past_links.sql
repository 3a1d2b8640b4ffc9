-- Every publisher's merged account on each past day on which it had one.
WITH shared AS (
    SELECT publisher_id, key_kind, accounts.*
    FROM {{past_accounts}} accounts
    JOIN {{publisher_keys}} ON key_kind = 'domain' AND match_key = company_domain
    UNION ALL
    SELECT publisher_id, key_kind, accounts.*
    FROM {{past_accounts}} accounts
    JOIN {{publisher_keys}} ON key_kind = 'name' AND match_key = account_name_key
), matches AS (
    FROM shared QUALIFY key_kind = min(key_kind) OVER (PARTITION BY day, crm_id)
)
SELECT publisher_id, day, min(key_kind) AS method, max(active_arr) AS active_arr,
       first({crm_id: crm_id, account_type: account_type} ORDER BY
           contains(lower(account_name), '(duplicate)') NULLS LAST,
           list_position(['Customer', 'Partner', 'Churned', 'Prospect'], account_type) NULLS LAST,
           active_arr DESC NULLS LAST, last_activity_date DESC NULLS LAST, crm_id) AS best,
       first(account_owner ORDER BY last_activity_date DESC, crm_id DESC)
           FILTER (account_owner IS NOT NULL AND last_activity_date IS NOT NULL) AS account_owner
FROM matches
GROUP BY publisher_id, day
