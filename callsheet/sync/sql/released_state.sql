-- What each account was last sent, after the logged releases.
SELECT crm_id, arg_max(payload_hash, run_no) AS payload_hash
FROM (
    SELECT crm_id, payload_hash, 0 AS run_no FROM crm_sync_state
    UNION ALL
    SELECT id, payload_hash, run_no FROM {{release_log}} WHERE id IS NOT NULL
)
GROUP BY crm_id
