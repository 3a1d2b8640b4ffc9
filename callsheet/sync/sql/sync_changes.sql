SELECT crm_id,
       CASE WHEN sent.payload_hash IS NULL THEN 'new'
            WHEN app_count IS NULL THEN 'cleared'
            ELSE 'changed'
       END AS change_kind,
       hashes.payload_hash, records.* EXCLUDE (crm_id)
FROM {{sync_records}} records
JOIN {{sync_fingerprints sync_payload=sync_records}} hashes USING (crm_id)
LEFT JOIN {{sent_state}} sent USING (crm_id)
WHERE hashes.payload_hash IS DISTINCT FROM sent.payload_hash
