WITH vendors AS (
    SELECT *, row_number() OVER (
        PARTITION BY publisher_id ORDER BY downloads, app_count, latest_install, mmp
    ) AS weight
    FROM {{vendor_share}}
    JOIN (
        SELECT publisher_id, current_mmp AS mmp, ifnull(sum(revenue), 0) AS revenue
        FROM {{app_facts}}
        GROUP BY ALL
    ) USING (publisher_id, mmp)
)
SELECT publisher_id, last(mmp ORDER BY weight) AS by_downloads,
       last(mmp ORDER BY app_count, weight) AS by_apps,
       last(mmp ORDER BY revenue, weight) AS by_revenue,
       last(mmp ORDER BY latest_install, weight) AS by_latest,
       list_unique([by_downloads, by_apps, by_revenue, by_latest]) = 1 AS rules_agree
FROM vendors
GROUP BY publisher_id
HAVING count(*) > 1
