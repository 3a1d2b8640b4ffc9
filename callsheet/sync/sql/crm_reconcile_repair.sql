WITH resent AS (
    FROM {{stale_accounts}}
    JOIN {{due_records}} ON id = crm_id
    JOIN {{sync_fingerprints sync_payload=due_records}} USING (crm_id)
), expected AS (
    SELECT crm_id FROM {{sync_payload}} UNION SELECT crm_id FROM {{sync_state_upsert}}
)
SELECT id, 'stale' AS finding, stale_fields,
       (row_number() OVER (ORDER BY id) - 1) // 200 AS batch_id, payload_hash,
       signal AS product_signal__c, sales_motion AS product_sales_motion__c,
       crm_sdk_mismatch AS product_crm_sdk_mismatch__c, priority_rank AS product_priority_rank__c,
       current_mmps AS product_current_mmps__c, main_mmp AS product_main_mmp__c,
       next_renewal_date AS product_next_renewal_date__c,
       last_switch_date AS product_last_mmp_switch_date__c,
       app_count AS product_app_count__c, home_app_count AS product_home_app_count__c
FROM resent
UNION ALL BY NAME
SELECT crm_id AS id, 'missing_in_crm' AS finding, payload_hash
FROM expected LEFT JOIN {{sync_state_upsert}} USING (crm_id)
WHERE crm_id NOT IN (SELECT id FROM crm_sync_target)
