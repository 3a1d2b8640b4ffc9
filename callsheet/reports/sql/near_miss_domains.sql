-- Tries every pair. levenshtein counts bytes, so it only preselects; one character has up to four.
WITH close AS MATERIALIZED (
    SELECT crm_id, publisher_id, publisher_domain, company_domain
    FROM (FROM {{stage_accounts}} ANTI JOIN {{account_matches}} USING (crm_id))
    JOIN (SELECT DISTINCT publisher_id, publisher_domain FROM {{stage_apps}})
        ON len(publisher_domain) BETWEEN len(company_domain) - 1 AND len(company_domain) + 1
    WHERE levenshtein(company_domain, publisher_domain) BETWEEN 1 AND 4
)
SELECT close.*, linked.crm_id IS NOT NULL AS publisher_is_linked
FROM close JOIN {{publisher_crm}} linked USING (publisher_id)
WHERE list_bool_or([
    left(company_domain, same) = left(publisher_domain, same) AND (
        company_domain[same + 2:] IN (publisher_domain[same + 1:], publisher_domain[same + 2:])
        OR company_domain[same + 1:] = publisher_domain[same + 2:]
    )
    FOR same IN range(len(company_domain) + 1)
])
