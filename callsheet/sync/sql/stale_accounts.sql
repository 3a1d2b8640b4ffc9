-- The accounts that show something else after a sync, and the facts that differ.
WITH shown AS (
    SELECT id, product_signal__c AS signal, product_sales_motion__c AS sales_motion,
           product_crm_sdk_mismatch__c AS crm_sdk_mismatch, product_priority_rank__c AS priority_rank,
           product_current_mmps__c AS current_mmps, product_main_mmp__c AS main_mmp,
           product_next_renewal_date__c AS next_renewal_date,
           product_last_mmp_switch_date__c AS last_switch_date,
           product_app_count__c AS app_count, product_home_app_count__c AS home_app_count
    FROM {{crm_sync_run}}
), differing AS (
    FROM (SELECT COLUMNS(*)::VARCHAR FROM shown)
    UNPIVOT INCLUDE NULLS (text FOR fact IN (COLUMNS(* EXCLUDE (id))))
    EXCEPT
    FROM (SELECT COLUMNS(*)::VARCHAR FROM {{due_records}})
    UNPIVOT INCLUDE NULLS (text FOR fact IN (COLUMNS(* EXCLUDE (crm_id))))
)
SELECT id, listagg(fact, ', ' ORDER BY fact) AS stale_fields FROM differing GROUP BY id
