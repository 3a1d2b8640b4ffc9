-- The rows of both business tables, each also as JSON.
SELECT 'golden_apps' AS table_name, app_id AS record_id, to_json(app) AS fields,
       crm_id, publisher_active_arr, downloads, next_renewal_date
FROM {{golden_apps}} app
UNION ALL
SELECT 'publisher_opportunities', publisher_id, to_json(listed),
       crm_id, publisher_active_arr, downloads, next_renewal_date
FROM {{publisher_opportunities}} listed
