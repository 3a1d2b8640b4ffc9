-- The reviews that the match model scores.
SELECT review_id, crm_id, publisher_id, is_same_company
FROM (SELECT * REPLACE (trim(crm_id) AS crm_id, trim(publisher_id) AS publisher_id) FROM match_reviews)
SEMI JOIN {{stage_accounts}} USING (crm_id)
SEMI JOIN {{stage_apps}} USING (publisher_id)
WHERE reviewed_at >= TIMESTAMP '2026-07-01'
