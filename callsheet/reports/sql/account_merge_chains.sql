WITH RECURSIVE fates AS (
    SELECT DISTINCT ON (crm_id) * FROM {{staged_changes}} ORDER BY crm_id, updated_at DESC, change_id DESC
), pointers AS (
    SELECT crm_id, merged_into FROM fates WHERE change_kind = 'merge' AND merged_into IS NOT NULL
), visited (origin, here) AS (
    FROM pointers
    UNION SELECT origin, merged_into FROM visited JOIN pointers ON crm_id = here
), ends AS (
    SELECT origin, count(*) AS steps,
           max(here) FILTER (here NOT IN (SELECT crm_id FROM pointers)) AS survivor
    FROM visited
    GROUP BY origin
)
SELECT origin AS crm_id, survivor AS surviving_crm_id, if(survivor IS NULL, NULL, steps) AS hops,
       CASE WHEN survivor IS NULL THEN 'cycle' WHEN change_kind = 'delete' THEN 'deleted' ELSE 'resolved' END AS status
FROM ends LEFT JOIN fates ON fates.crm_id = survivor
