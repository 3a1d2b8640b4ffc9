SELECT ifnull(signal, 'none') AS signal,
       ifnull(due_motion, if(hints.day IS NULL, 'new_business', 'verify_crm_account')) AS sales_motion,
       count(*) AS deals,
       count(*) FILTER (outcome = 'Won') AS won, count(*) FILTER (outcome = 'Lost') AS lost,
       won / nullif(won + lost, 0) AS win_rate,
       ifnull(sum(amount) FILTER (outcome = 'Won'), 0)::BIGINT AS won_amount
FROM {{deal_signals}} opened JOIN {{settings}} USING (window_days, recent_days)
LEFT JOIN {{past_links past_days=deal_month_eves}} links
       ON links.publisher_id = opened.publisher_id AND links.day = opened.day - 1
LEFT JOIN {{past_suggestions past_days=deal_month_eves}} hints
       ON hints.publisher_id = opened.publisher_id AND hints.day = opened.day - 1
LEFT JOIN {{motion_rules}} rules ON rules.account_type = links.best.account_type
GROUP BY 1, 2
