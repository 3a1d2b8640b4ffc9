SELECT window_days AS renewal_window_days, recent_days AS recent_switch_days,
       count(signal) FILTER (outcome IN ('Won', 'Lost')) AS listed_deals,
       count(signal) FILTER (outcome = 'Won') AS listed_won,
       listed_won / nullif(listed_deals, 0) AS win_rate,
       listed_won / nullif(count(*) FILTER (outcome = 'Won'), 0) AS wins_captured
FROM {{threshold_grid}} LEFT JOIN {{deal_signals}} USING (window_days, recent_days)
GROUP BY window_days, recent_days
