-- The raw name and website in every CRM change.
SELECT DISTINCT 'change' AS side, change_id AS record_id, account_name AS name, website AS site
FROM {{change_feed}}
