-- Each deal of a known publisher with its signal under every pair of thresholds.
FROM {{dated_deals}}
JOIN {{product_signals moments=deal_moments publisher_rollup=dated_rollup}} USING (publisher_id, day)
