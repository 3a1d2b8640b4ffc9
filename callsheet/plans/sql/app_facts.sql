-- Every known app with its performance and vendor state.
SELECT *
FROM {{stage_apps}}
LEFT JOIN {{platform_pivot}} USING (app_id)
LEFT JOIN {{app_vendor_state}} USING (app_id)
