-- The last decided review of each pair.
SELECT trim(crm_id) AS crm_id, trim(publisher_id) AS publisher_id,
       last(is_same_company ORDER BY reviewed_at, review_id) AS is_same
FROM match_reviews
WHERE is_same_company IS NOT NULL
GROUP BY 1, 2
