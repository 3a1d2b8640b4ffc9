WITH source_rows AS (
    SELECT 'app_category' AS source_name, app_id, ['only'] AS grain FROM {{stage_categories}}
    UNION ALL SELECT 'app_performance', app_id, [system] FROM {{stage_performance}}
    UNION ALL SELECT 'sdk_installs', app_id, [mmp, install_date::VARCHAR] FROM {{stage_installs}}
)
SELECT source_name, 'unknown_app' AS finding, app_id, count(*) AS row_count
FROM source_rows ANTI JOIN {{stage_apps}} USING (app_id)
GROUP BY source_name, app_id
UNION ALL
SELECT source_name, 'missing_app', app_id, 0
FROM (
    SELECT unnest(['app_category', 'app_performance', 'sdk_installs']) AS source_name, app_id
    FROM {{stage_apps}}
)
ANTI JOIN source_rows USING (source_name, app_id)
UNION ALL
SELECT source_name, 'repeated_key', app_id, count(*) - count(DISTINCT grain) AS surplus
FROM source_rows
WHERE app_id IS NOT NULL
GROUP BY source_name, app_id
HAVING surplus > 0
