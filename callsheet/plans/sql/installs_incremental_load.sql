SELECT *, false AS is_new FROM {{stage_installs}}
UNION ALL
SELECT *, true
FROM (
    SELECT app_id, mmp, install_date
    FROM {{staged_reports}}
    WHERE is_usable AND updated_at > TIMESTAMP '2026-09-15'
    EXCEPT
    FROM {{stage_installs}}
)
