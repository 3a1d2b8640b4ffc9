-- Every publisher and month with a deal, under every pair of thresholds.
SELECT DISTINCT publisher_id, day, window_days, recent_days FROM {{dated_deals}}, {{threshold_grid}}
