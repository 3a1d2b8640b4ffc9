SELECT file_id, source_name, 'bad_value' AS fault, line_no, column_name, field_value
FROM (SELECT *, trim(field_value) AS text FROM {{read_source_files}})
WHERE text <> '' AND NOT CASE
    WHEN column_name IN ('downloads', 'users', 'active_arr')
        THEN text SIMILAR TO '[+-]?[0-9]+' AND try_cast(text AS BIGINT) IS NOT NULL
    WHEN column_name = 'revenue'
        THEN text SIMILAR TO '[+-]?[0-9]+(\.[0-9]+)?' AND try_cast(text AS DECIMAL(18, 2)) IS NOT NULL
    WHEN column_name IN ('install_date', 'last_activity_date')
        THEN len(text) = 10 AND try_cast(text AS DATE)::VARCHAR IS NOT DISTINCT FROM text
    ELSE true
END
UNION ALL
SELECT file_id, source_name, 'malformed_line', line_no, NULL, line
FROM {{file_lines}}
JOIN (SELECT DISTINCT file_id, width FROM {{header_positions}} WHERE is_readable) USING (file_id)
WHERE len(fields) IS DISTINCT FROM width
UNION ALL
SELECT file_id, source_name, 'missing_column', 1, column_name, NULL
FROM source_files JOIN {{header_positions}} USING (file_id)
WHERE position IS NULL
UNION ALL
SELECT file_id, source_name, 'unknown_source', NULL, NULL, NULL
FROM source_files ANTI JOIN {{needed_columns}} USING (source_name)
