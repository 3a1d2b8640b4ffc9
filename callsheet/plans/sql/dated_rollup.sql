-- The counts behind the signal, app by app, for every moment asked about.
WITH covered AS (
    SELECT moments.*, own.mmp = home AS on_home, older.mmp = home AS from_home,
           older.mmp IS NOT NULL AND day - own.span_start <= moments.recent_days AS is_recent,
           list_min([
               (contract_start_date + INTERVAL (age) YEAR)::DATE
               FOR age IN range(1, year(day) - year(contract_start_date) + 2)
               IF contract_start_date + INTERVAL (age) YEAR >= day
           ]) AS renewal
    FROM {{moments}} moments
    JOIN {{install_spans settings=uncut_settings}} own
        ON own.publisher_id = moments.publisher_id AND own.span_start <= day AND day < own.span_end
    JOIN {{contract_periods settings=uncut_settings}} contract
        ON contract.publisher_id = own.publisher_id AND contract.mmp = own.mmp
       AND own.span_start BETWEEN contract_start_date AND contract_end_date
    LEFT JOIN {{install_spans settings=uncut_settings}} older
        ON older.app_id = own.app_id AND older.recency_rank = own.recency_rank + 1,
    (SELECT home FROM {{settings}})
)
SELECT publisher_id, day, window_days, recent_days, app_count,
       count(*) FILTER (on_home) AS home_app_count,
       count(*) FILTER (is_recent AND from_home) AS apps_left_home_sdk,
       count(*) FILTER (is_recent AND on_home) AS apps_adopted_home_sdk,
       count(*) FILTER (is_recent AND NOT on_home) AS apps_switched_to_competitor,
       count(*) FILTER (renewal - day <= window_days AND on_home) AS home_apps_renewing,
       count(*) FILTER (renewal - day <= window_days AND NOT on_home) AS competitor_apps_renewing,
       min(renewal) AS next_renewal_date
FROM {{moments}}
JOIN (SELECT publisher_id, count(*) AS app_count FROM {{stage_apps}} GROUP BY ALL) USING (publisher_id)
LEFT JOIN covered USING (publisher_id, day, window_days, recent_days)
GROUP BY ALL
