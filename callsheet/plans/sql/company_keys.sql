-- Both match keys of every CRM record and app, under its untrimmed id.
SELECT * FROM {{normalize_domains}} JOIN {{normalize_company_names}} USING (side, record_id)
