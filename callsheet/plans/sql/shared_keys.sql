-- Every account and publisher with a key in common: tier 1 is a domain, tier 2 a name.
SELECT crm_id, publisher_id, 1 AS tier
FROM {{stage_accounts}} JOIN {{stage_apps}} ON company_domain = publisher_domain
UNION
SELECT crm_id, publisher_id, 2
FROM {{stage_accounts}} JOIN {{stage_apps}} ON account_name_key = nullif(publisher_name_key, '')
