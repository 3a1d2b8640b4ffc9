SELECT crm_id, change_kind, payload_hash, signal, priority_rank, next_renewal_date,
       crm_id IN (SELECT id FROM {{sync_batches}} EXCEPT SELECT id FROM {{accepted_updates}}) AS was_rejected
FROM {{sync_changes sent_state=sync_state_upsert settings=follow_up_settings}}
