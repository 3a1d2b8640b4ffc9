SELECT window_days AS renewal_window_days, recent_days AS recent_switch_days, signal,
       count(publisher_id) AS publishers,
       sum(count(publisher_id)) OVER (PARTITION BY window_days, recent_days)::BIGINT AS list_size
FROM (
    FROM {{threshold_grid}},
         unnest(['left_home_sdk', 'competitor_renewal', 'switched_to_competitor', 'adopted_home_sdk',
                 'home_sdk_renewal']) signals (signal)
)
LEFT JOIN {{product_signals moments=grid_moments publisher_rollup=dated_rollup}}
    USING (window_days, recent_days, signal)
GROUP BY window_days, recent_days, signal
