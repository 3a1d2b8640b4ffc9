SELECT deal_id, deals.publisher_id, opened_date, outcome, amount, best.crm_id AS crm_id,
       if(deals.publisher_id IN (SELECT publisher_id FROM {{stage_apps}}),
          ifnull(method, 'unmatched'), NULL) AS crm_match_method,
       best.account_type AS account_type, active_arr, account_owner
FROM (SELECT * REPLACE (nullif(trim(publisher_id), '') AS publisher_id) FROM crm_deals) deals
LEFT JOIN {{past_links}} links ON links.publisher_id = deals.publisher_id AND day = opened_date
