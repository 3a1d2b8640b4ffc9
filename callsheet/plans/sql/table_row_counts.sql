-- The rows in each table of the warehouse, and in its export if it has one.
SELECT table_name, row_count, if(is_exported, row_count, NULL) AS exported_rows
FROM (
    SELECT 'stg_app_identification', count(*), false FROM {{stage_apps}}
    UNION ALL SELECT 'stg_app_category', count(*), false FROM {{stage_categories}}
    UNION ALL SELECT 'stg_app_performance', count(*), false FROM {{stage_performance}}
    UNION ALL SELECT 'stg_sdk_installs', count(*), false FROM {{stage_installs}}
    UNION ALL SELECT 'stg_crm_accounts', count(*), false FROM {{stage_accounts}}
    UNION ALL SELECT 'int_app_mmp', count(*), false FROM {{app_vendor_state}}
    UNION ALL SELECT 'int_publisher_crm', count(*), false FROM {{publisher_crm}}
    UNION ALL SELECT 'int_publisher_mmp', count(*), false FROM {{publisher_main_vendor}}
    UNION ALL SELECT 'golden_apps', count(*), true FROM {{golden_apps}}
    UNION ALL SELECT 'publisher_opportunities', count(*), true FROM {{publisher_opportunities}}
) counts (table_name, row_count, is_exported)
