SELECT side, record_id,
       CASE WHEN words IS NULL THEN NULL
            WHEN len(words) = 0 THEN ''
            WHEN len(words) > 1 AND words[-1] IN ('inc', 'llc', 'ltd', 'gmbh', 'corp')
                THEN array_to_string(words[:-2], ' ')
            ELSE array_to_string(words, ' ')
       END AS name_key
FROM (
    SELECT *, regexp_extract_all(
        replace(lower(nullif(trim(name), '')), '(duplicate)', ''), '[a-z0-9]+'
    ) AS words
    FROM {{company_fields}}
)
