WITH arrivals (channel, source_name, id, arrival) AS (
    SELECT 'file', source_name, file_id, delivered_at FROM source_files
    UNION SELECT 'feed', 'sdk_install_feed', report_id, received_at FROM sdk_install_feed
    UNION SELECT 'feed', 'crm_account_changes', change_id, received_at FROM crm_account_changes
), gaps AS (
    SELECT *, epoch_us(arrival) - lag(epoch_us(arrival)) OVER (
        PARTITION BY channel, source_name ORDER BY arrival
    ) AS gap
    FROM arrivals
    WHERE arrival <= TIMESTAMP '2026-10-03'
)
SELECT channel, source_name, count(*) AS arrivals, max(arrival) AS last_arrival,
       (epoch_us(TIMESTAMP '2026-10-03') - epoch_us(last_arrival)) // 1000000 AS age_seconds,
       max(gap) // 1000000 AS longest_gap_seconds, age_seconds > 172800 AS is_stale
FROM gaps
GROUP BY channel, source_name
