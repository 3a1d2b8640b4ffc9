-- What each account was last sent.
FROM crm_sync_state
