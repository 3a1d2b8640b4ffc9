-- The default parameters one year earlier.
SELECT * REPLACE (DATE '2025-09-14' AS today) FROM {{settings}}
