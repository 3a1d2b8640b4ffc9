WITH latest AS (
    SELECT DISTINCT ON (crm_id) *
    FROM {{staged_changes}}
    WHERE updated_at > TIMESTAMP '2026-09-15'
    ORDER BY crm_id, updated_at DESC, change_id DESC
)
SELECT *, NULL::TIMESTAMP AS updated_at FROM {{stage_accounts}} ANTI JOIN latest USING (crm_id)
UNION ALL
SELECT * EXCLUDE (change_id, change_kind, merged_into) FROM latest WHERE change_kind = 'upsert'
