SELECT date_trunc('hour', updated_at) AS hour_start, count(*) AS deliveries,
       count(DISTINCT report_id) AS reports,
       count(DISTINCT report_id) FILTER (NOT is_usable) AS unusable,
       count(DISTINCT report_id) FILTER (received_at > updated_at + INTERVAL 600 SECOND) AS late,
       floor(max(epoch_us(received_at) - epoch_us(updated_at)) / 1000000)::BIGINT AS max_delay_seconds
FROM {{staged_reports}}
GROUP BY ALL
