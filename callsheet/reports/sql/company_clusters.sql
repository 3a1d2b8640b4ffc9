WITH RECURSIVE members AS (
    SELECT 'account' AS member_kind, crm_id AS member_id FROM {{stage_accounts}}
    UNION SELECT 'publisher', publisher_id FROM {{stage_apps}}
), ties (here, there) AS (
    SELECT 'account:' || crm_id, 'publisher:' || publisher_id FROM {{shared_keys}}
    UNION SELECT 'publisher:' || publisher_id, 'account:' || crm_id FROM {{shared_keys}}
), reachable AS (
    SELECT *, member_kind || ':' || member_id AS here FROM members
    UNION SELECT member_kind, member_id, there FROM reachable JOIN ties USING (here)
)
SELECT member_kind, member_id, min(here) AS cluster_id,
       count(*) FILTER (here LIKE 'account:%') AS cluster_accounts,
       count(*) FILTER (here LIKE 'publisher:%') AS cluster_publishers
FROM reachable
GROUP BY ALL
