-- The pairs of thresholds that are tried.
FROM unnest([30, 60, 90, 120]) windows (window_days), unnest([60, 120, 180]) recents (recent_days)
