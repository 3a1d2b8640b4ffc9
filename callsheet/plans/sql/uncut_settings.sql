-- The default parameters with no install cut off.
SELECT * REPLACE (DATE '9999-12-30' AS today) FROM {{settings}}
