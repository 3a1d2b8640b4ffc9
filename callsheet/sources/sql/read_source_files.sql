SELECT file_id, source_name, line_no, column_name, nullif(fields[position], '') AS field_value
FROM {{file_lines}} JOIN {{header_positions}} USING (file_id)
WHERE line_no > 1 AND is_readable AND len(fields) = width
