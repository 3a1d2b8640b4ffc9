WITH teams AS (
    SELECT territory, list_sort(list(DISTINCT account_owner)) AS reps
    FROM (SELECT unnest([territory, NULL]) AS territory, account_owner FROM {{publisher_crm}})
    WHERE account_owner IS NOT NULL
    GROUP BY territory
), routed AS (
    SELECT listed.*, reps,
           CASE WHEN sales_motion = 'partner' THEN 'partnerships'
                WHEN sales_motion = 'verify_crm_account' THEN 'sales_ops'
                WHEN account_owner IS NOT NULL THEN 'owner'
                WHEN reps IS NOT NULL THEN 'proposed'
                ELSE 'sales_ops'
           END AS route
    FROM {{publisher_opportunities}} listed
    LEFT JOIN teams ON listed.territory IS NOT DISTINCT FROM teams.territory
), dealt AS (
    SELECT publisher_id, rank, sales_motion, territory, route,
           CASE route WHEN 'owner' THEN account_owner WHEN 'proposed' THEN reps[
               (row_number() OVER (PARTITION BY territory, route ORDER BY rank) - 1) % len(reps) + 1
           ] END AS rep
    FROM routed
)
SELECT *, row_number() OVER (PARTITION BY rep, if(rep IS NULL, route, NULL) ORDER BY rank) AS queue_position
FROM dealt
