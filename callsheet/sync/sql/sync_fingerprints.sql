-- Spells every value out character by character; one beyond 16 bits becomes a surrogate pair.
WITH members AS (
    FROM (SELECT crm_id AS account, COLUMNS(*)::VARCHAR FROM {{sync_payload}})
    UNPIVOT INCLUDE NULLS (text FOR name IN (COLUMNS(* EXCLUDE (account))))
), spelled AS (
    SELECT *, array_to_string([
        CASE WHEN code IN (8, 9, 10, 12, 13, 34, 92) THEN (to_json(chr(code))::VARCHAR)[2:-2]
             WHEN code BETWEEN 32 AND 126 THEN chr(code)
             WHEN code < 65536 THEN printf('\u%04x', code)
             ELSE printf('\u%04x\u%04x', 55296 + (code - 65536) // 1024, 56320 + code % 1024)
        END
        FOR code IN [unicode(letter) FOR letter IN string_split(text, '')]
    ], '') AS escaped
    FROM members
)
SELECT account AS crm_id,
       sha256('{' || listagg(
           '"' || name || '": ' || CASE
               WHEN text IS NULL THEN 'null'
               WHEN name IN ('priority_rank', 'app_count', 'home_app_count') THEN text
               ELSE '"' || escaped || '"'
           END, ', ' ORDER BY name
       ) || '}') AS payload_hash
FROM spelled
GROUP BY account
