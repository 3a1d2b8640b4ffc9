-- Each batch, and whether the CRM knows all of its accounts.
SELECT batch_id, count(*) AS record_count, min(id) AS first_id, max(id) AS last_id,
       bool_and(id IN (SELECT id FROM crm_sync_target)) AS accepted
FROM {{sync_batches}}
GROUP BY batch_id
