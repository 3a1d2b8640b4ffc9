-- A contract starts on each day that a span starts and no earlier span reaches.
WITH periods AS (
    SELECT DISTINCT publisher_id, mmp, span_start, span_end FROM {{install_spans}}
), starts AS (
    SELECT DISTINCT publisher_id, mmp, span_start AS contract_start_date
    FROM periods own
    ANTI JOIN periods earlier
        ON earlier.publisher_id = own.publisher_id AND earlier.mmp = own.mmp
       AND earlier.span_start < own.span_start AND earlier.span_end >= own.span_start
)
SELECT spans.publisher_id, spans.mmp,
       row_number() OVER (
           PARTITION BY spans.publisher_id, spans.mmp ORDER BY contract_start_date
       ) AS contract_no,
       contract_start_date, max(span_end) AS contract_end_date, count(*) AS span_count,
       count(*) FILTER (recency_rank = 1) AS current_app_count
FROM {{install_spans}} spans
ASOF JOIN starts
    ON starts.publisher_id = spans.publisher_id AND starts.mmp = spans.mmp
   AND span_start >= contract_start_date
GROUP BY spans.publisher_id, spans.mmp, contract_start_date
