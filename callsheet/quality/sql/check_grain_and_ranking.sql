SELECT 'one_row_per_app' AS check_name, count(*) AS checked,
       count(*) - count(DISTINCT app_id) AS violations
FROM {{golden_apps}}
UNION ALL
SELECT 'one_row_per_publisher', count(*), count(*) - count(DISTINCT publisher_id)
FROM {{publisher_opportunities}}
UNION ALL
SELECT 'account_has_one_publisher', count(DISTINCT crm_id), count(DISTINCT crm_id) FILTER (nth > 1)
FROM (SELECT crm_id, row_number() OVER (PARTITION BY crm_id) AS nth FROM {{publisher_crm}})
UNION ALL
SELECT 'rank_follows_score', count(*), count(*) FILTER (is_misplaced)
FROM (
    SELECT rank IS DISTINCT FROM row_number() OVER ranking
           OR performance_score > lag(performance_score) OVER ranking AS is_misplaced
    FROM {{publisher_opportunities}}
    WINDOW ranking AS (ORDER BY rank, performance_score DESC)
)
