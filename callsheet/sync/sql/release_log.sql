-- What releases have done so far, which is nothing. `next_release` adds a row with an outcome for
-- each run, and a row with an id for each record that the CRM accepted from it.
SELECT 0 AS run_no, NULL::DATE AS run_date, '' AS outcome, id, '' AS payload_hash, COLUMNS('^product_')
FROM crm_sync_target
WHERE false
