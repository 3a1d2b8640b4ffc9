-- The publishers, dates and thresholds for which dated_rollup is evaluated: one week, by default.
SELECT DISTINCT publisher_id, today - back::INTEGER AS day, window_days, recent_days
FROM {{stage_apps}}, {{settings}}, range(7) days (back)
