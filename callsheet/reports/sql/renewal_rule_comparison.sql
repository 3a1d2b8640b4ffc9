SELECT publisher_id,
       CASE WHEN shared.signal IS NULL THEN 'removed' WHEN own.signal IS NULL THEN 'added' ELSE 'relabelled' END AS effect,
       shared.signal AS contract_signal, own.signal AS per_app_signal,
       shared.next_renewal_date AS contract_renewal_date, own.next_renewal_date AS per_app_renewal_date
FROM {{product_signals}} shared
JOIN {{product_signals app_contracts=own_contracts}} own USING (publisher_id)
WHERE shared.signal IS DISTINCT FROM own.signal
