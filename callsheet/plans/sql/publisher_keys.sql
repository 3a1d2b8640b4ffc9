SELECT DISTINCT publisher_id, key_kind, match_key
FROM {{stage_apps}}
UNPIVOT (match_key FOR key_kind IN (publisher_domain AS 'domain', publisher_name_key AS 'name'))
WHERE match_key <> ''
