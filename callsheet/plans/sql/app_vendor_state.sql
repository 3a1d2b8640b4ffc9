SELECT switches.*, contract_start_date, next_renewal_date, days_to_renewal, is_in_renewal_window
FROM {{app_switches}} switches JOIN {{app_renewals}} USING (app_id)
