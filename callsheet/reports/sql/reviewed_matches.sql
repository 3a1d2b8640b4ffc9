-- The matched pairs once people's verdicts are applied.
WITH pairs AS (
    SELECT crm_id, publisher_id,
           if(is_same AND is_confirmed IS NOT TRUE, 'review', match_method) AS method
    FROM {{account_matches}} FULL JOIN {{review_verdicts}} USING (crm_id, publisher_id)
    WHERE is_same IS NOT FALSE
      AND crm_id IN (SELECT crm_id FROM {{stage_accounts}})
      AND publisher_id IN (SELECT publisher_id FROM {{stage_apps}})
)
SELECT crm_id, publisher_id, method AS match_method, method <> 'possible' AS is_confirmed
FROM pairs
QUALIFY is_confirmed OR NOT (
    bool_or(is_confirmed) OVER (PARTITION BY crm_id)
    OR bool_or(is_confirmed) OVER (PARTITION BY publisher_id)
)
