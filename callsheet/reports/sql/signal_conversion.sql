SELECT ifnull(signal, 'none') AS signal, count(*) AS deals,
       count(*) FILTER (outcome = 'Won') AS won, count(*) FILTER (outcome = 'Lost') AS lost,
       won / nullif(won + lost, 0) AS win_rate,
       ifnull(sum(amount) FILTER (outcome = 'Won'), 0)::BIGINT AS won_amount
FROM {{deal_signals}} JOIN {{settings}} USING (window_days, recent_days)
GROUP BY 1
