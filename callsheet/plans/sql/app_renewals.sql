-- Walks through the anniversaries and takes the first that has not passed.
SELECT app_id, publisher_id, mmp, contract_start_date,
       list_min([
           (contract_start_date + INTERVAL (age) YEAR)::DATE
           FOR age IN range(1, year(today) - year(contract_start_date) + 2)
           IF contract_start_date + INTERVAL (age) YEAR >= today
       ]) AS next_renewal_date,
       next_renewal_date - today AS days_to_renewal,
       days_to_renewal <= window_days AS is_in_renewal_window,
       next_renewal_date - window_days AS renewal_window_opens
FROM {{app_contracts}}, {{settings}}
