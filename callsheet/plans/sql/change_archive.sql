-- The raw CRM changes from before the feed began.
FROM crm_account_archive
