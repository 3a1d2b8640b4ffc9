-- The raw CRM changes.
FROM crm_account_changes
