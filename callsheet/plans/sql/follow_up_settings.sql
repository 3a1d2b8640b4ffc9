-- The default parameters on the follow-up date.
SELECT * REPLACE (DATE '2026-10-02' AS today) FROM {{settings}}
