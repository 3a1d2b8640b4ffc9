-- Where each needed column stands in its file's header, and whether the file has them all.
SELECT *, bool_and(position IS NOT NULL) OVER (PARTITION BY file_id) AS is_readable
FROM (
    SELECT file_id, column_name, len(fields) AS width,
           list_position([lower(name) FOR name IN fields], column_name) AS position
    FROM {{file_lines}} JOIN {{needed_columns}} USING (source_name)
    WHERE line_no = 1
)
