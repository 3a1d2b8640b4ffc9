-- The deals that the deal model scores, with their outcome.
SELECT deal_id, trim(publisher_id) AS publisher_id,
       if(outcome IN ('Won', 'Lost'), outcome = 'Won', NULL) AS won
FROM crm_deals
WHERE opened_date >= DATE '2026-06-01'
  AND trim(publisher_id) IN (SELECT publisher_id FROM {{stage_apps}})
