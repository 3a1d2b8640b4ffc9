-- The vendor that each app was on at each month end up to the as-of date.
WITH month_ends AS (
    SELECT last_day(unnest(generate_series(
        date_trunc('month', min(span_start))::TIMESTAMP, max(today)::TIMESTAMP, INTERVAL 1 MONTH
    ))) AS month_end
    FROM {{install_spans}}, {{settings}}
)
SELECT month_end, app_id, publisher_id, mmp
FROM month_ends JOIN {{install_spans}} ON span_start <= month_end AND month_end < span_end, {{settings}}
WHERE month_end <= today
