-- How many of the other listed publishers each one beats; volume counts downloads and users.
SELECT *,
       rank() OVER (ORDER BY downloads NULLS LAST) + rank() OVER (ORDER BY users NULLS LAST) - 2
           AS volume_wins,
       rank() OVER (ORDER BY revenue NULLS LAST) - 1 AS revenue_wins,
       greatest(count(*) OVER () - 1, 1) AS rivals
FROM {{listed_publishers}}
