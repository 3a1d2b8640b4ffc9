SELECT nullif(trim(COLUMNS(['app_id', 'publisher_id', 'app_name', 'publisher_name'])), ''),
       nullif(lower(trim(app_domain)), '') AS app_domain,
       domain_key AS publisher_domain,
       name_key AS publisher_name_key
FROM app_identification JOIN {{company_keys}} ON side = 'app' AND record_id = app_id
