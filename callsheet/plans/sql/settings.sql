-- The default parameters; the volume weight is weight_parts / all_parts.
SELECT DATE '2026-09-14' AS today, 90 AS window_days, 120 AS recent_days,
       1 AS weight_parts, 2 AS all_parts, 'Velmoro' AS home
