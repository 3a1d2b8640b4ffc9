-- The raw name and website of every CRM record and every app's publisher.
SELECT 'account' AS side, crm_id AS record_id, account_name AS name, website AS site FROM crm_accounts
UNION ALL
SELECT 'app', app_id, publisher_name, publisher_domain FROM app_identification
