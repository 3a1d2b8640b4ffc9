-- The publishers and past days with no linked account, but an unlinked holding company of that name.
WITH unlinked AS (
    FROM {{past_accounts}} ANTI JOIN {{publisher_keys}}
        ON match_key = if(key_kind = 'domain', company_domain, account_name_key)
)
SELECT publisher_id, day
FROM unlinked JOIN {{stage_apps}} ON account_name_key = publisher_name_key || ' holdings'
EXCEPT
SELECT publisher_id, day FROM {{past_links}}
