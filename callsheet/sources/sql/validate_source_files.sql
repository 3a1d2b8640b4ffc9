SELECT file_id, files.source_name,
       ifnull(first(fault ORDER BY fault = 'bad_value'), 'accepted') AS status,
       listagg(column_name, ', ' ORDER BY column_name) FILTER (fault = 'missing_column') AS missing_columns,
       data_lines,
       count(*) FILTER (fault = 'malformed_line') AS malformed_lines,
       count(*) FILTER (fault = 'bad_value') AS bad_values
FROM (SELECT file_id, source_name, count(*) - 1 AS data_lines FROM {{file_lines}} GROUP BY ALL) files
LEFT JOIN {{source_file_faults}} USING (file_id)
GROUP BY ALL
