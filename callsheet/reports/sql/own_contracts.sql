-- Contracts as they would be if every app had one of its own.
SELECT app_id, publisher_id, mmp, span_start AS contract_start_date
FROM {{install_spans}}
WHERE recency_rank = 1
