-- The records of the batches that the CRM accepts.
SELECT * EXCLUDE (batch_id)
FROM {{sync_batches}} SEMI JOIN (FROM {{sync_push_outcomes}} WHERE accepted) USING (batch_id)
