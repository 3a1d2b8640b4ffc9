WITH lines AS (
    SELECT file_id, line_no, map(list(column_name), list(nullif(trim(field_value), ''))) AS field
    FROM {{read_source_files}}
    SEMI JOIN (FROM {{validate_source_files}} WHERE status = 'accepted') USING (file_id)
    WHERE source_name = 'app_performance'
    GROUP BY file_id, line_no
)
SELECT field['app_id'] AS app_id, field['system'] AS system, field['downloads']::BIGINT AS downloads,
       field['users']::BIGINT AS users, field['revenue']::DECIMAL(18, 2) AS revenue, file_id
FROM lines JOIN source_files USING (file_id)
WHERE app_id IS NOT NULL AND system IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY app_id, system ORDER BY delivered_at DESC, file_id DESC, line_no DESC) = 1
