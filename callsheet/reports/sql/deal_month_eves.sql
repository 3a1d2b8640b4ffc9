-- The last day before each month in which a deal was opened.
SELECT DISTINCT day - 1 AS day FROM {{dated_deals}}
