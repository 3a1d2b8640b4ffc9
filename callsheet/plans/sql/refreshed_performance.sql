-- Staged performance with the delivered figures in place of the extract's.
FROM {{stage_performance}} ANTI JOIN {{stream_performance_files}} USING (app_id, system)
UNION ALL
SELECT * EXCLUDE (file_id) FROM {{stream_performance_files}}
