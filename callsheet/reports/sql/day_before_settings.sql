-- The parameters in use, a day earlier.
SELECT * REPLACE (today - 1 AS today) FROM {{settings}}
