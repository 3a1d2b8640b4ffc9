-- The start of the running contract that covers each app.
SELECT app_id, publisher_id, mmp, contract_start_date
FROM {{install_spans}} JOIN {{contract_periods}} USING (publisher_id, mmp)
WHERE recency_rank = 1 AND current_app_count > 0
