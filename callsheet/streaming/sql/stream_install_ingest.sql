SELECT app_id, mmp, install_date, count(DISTINCT report_id) AS reports,
       min(updated_at) AS first_reported_at, max(updated_at) AS last_reported_at
FROM {{staged_reports}}
WHERE is_usable
GROUP BY ALL
