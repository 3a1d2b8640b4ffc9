-- The publishers with a decided deal and all three measures.
FROM {{publisher_rollup}}
SEMI JOIN (FROM {{dated_deals}} WHERE outcome IN ('Won', 'Lost')) USING (publisher_id)
WHERE downloads IS NOT NULL AND users IS NOT NULL AND revenue IS NOT NULL
