SELECT publisher_id, publisher_name, publisher_domain, app_count, downloads, users, revenue,
       main_mmp, next_renewal_date, signal
FROM {{product_signals}}
LEFT JOIN {{publisher_main_vendor}} USING (publisher_id)
ANTI JOIN {{account_matches}} USING (publisher_id)
