-- The figures by which one build is compared with the next.
SELECT 'rows_' || table_name AS metric, row_count::DOUBLE AS value FROM {{table_row_counts}}
UNION ALL
SELECT 'match_rate', count(crm_id) / greatest(count(*), 1) FROM {{publisher_crm}}
UNION ALL
SELECT 'total_arr', ifnull(sum(publisher_active_arr), 0) FROM {{golden_apps}}
UNION ALL
SELECT due_flag, count(DISTINCT publisher_id)
FROM {{mismatch_rules}} LEFT JOIN {{golden_apps}} ON crm_sdk_mismatch = due_flag
GROUP BY due_flag
