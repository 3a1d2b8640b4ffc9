SELECT (row_number() OVER (ORDER BY crm_id) - 1) // 200 AS batch_id, crm_id AS id,
       signal AS product_signal__c, sales_motion AS product_sales_motion__c,
       crm_sdk_mismatch AS product_crm_sdk_mismatch__c, priority_rank AS product_priority_rank__c,
       current_mmps AS product_current_mmps__c, main_mmp AS product_main_mmp__c,
       next_renewal_date AS product_next_renewal_date__c,
       last_switch_date AS product_last_mmp_switch_date__c,
       app_count AS product_app_count__c, home_app_count AS product_home_app_count__c
FROM {{sync_changes}}
