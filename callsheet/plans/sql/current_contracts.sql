SELECT publisher_id, mmp, count(*) AS current_app_count, contract_start_date, next_renewal_date,
       days_to_renewal, is_in_renewal_window, renewal_window_opens
FROM {{app_renewals}}
GROUP BY ALL
