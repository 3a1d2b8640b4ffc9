-- The header and the non-empty lines of every delivered file; fields is null if quoting is broken.
WITH numbered AS (
    SELECT file_id, source_name, generate_subscripts(lines, 1) AS line_no, unnest(lines) AS line
    FROM (
        SELECT *, string_split_regex(regexp_replace(ifnull(csv_text, ''), '^\x{FEFF}', ''), '\r?\n') AS lines
        FROM source_files
    )
), pieces AS (
    SELECT *, regexp_extract_all(',' || line, ',("([^"]|"")*"|[^,"]*)') AS raw
    FROM numbered
    WHERE line_no = 1 OR line <> ''
)
SELECT file_id, source_name, line_no, line,
       if(array_to_string(raw, '') = ',' || line,
          [if(piece[2] = '"', replace(piece[3:-2], '""', '"'), piece[2:]) FOR piece IN raw],
          NULL) AS fields
FROM pieces
