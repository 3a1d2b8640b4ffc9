-- Every account as it stood at the end of each past day.
WITH changes AS (
    SELECT *, 0 AS feed FROM {{staged_changes change_feed=change_archive}}
    UNION ALL
    SELECT *, 1 FROM {{staged_changes}}
)
SELECT * FROM {{past_days}} JOIN changes ON updated_at::DATE <= day
QUALIFY change_kind = 'upsert' AND 1 = row_number() OVER (
    PARTITION BY day, crm_id ORDER BY updated_at DESC, change_id DESC, feed DESC
)
