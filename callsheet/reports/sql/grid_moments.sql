-- Every publisher today, under every pair of thresholds.
SELECT DISTINCT publisher_id, today AS day, grid.* FROM {{stage_apps}}, {{settings}}, {{threshold_grid}} grid
