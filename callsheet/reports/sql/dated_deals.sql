-- Deals with a trimmed publisher and the first day of the month they were opened in.
SELECT trim(publisher_id) AS publisher_id, date_trunc('month', opened_date)::DATE AS day, outcome, amount
FROM crm_deals
