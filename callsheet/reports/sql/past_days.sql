-- The days for which the CRM is rebuilt: those on which deals opened, and twelve month ends.
SELECT opened_date AS day FROM crm_deals
UNION
FROM {{past_month_ends}}
