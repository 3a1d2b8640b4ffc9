WITH histories AS (
    SELECT app_id, list((mmp, install_date) ORDER BY install_date DESC, mmp) AS installs
    FROM {{stage_installs}}, {{settings}}
    WHERE app_id IS NOT NULL AND mmp IS NOT NULL AND install_date <= today
    GROUP BY app_id
)
SELECT app_id, recency_rank, installs[recency_rank][1] AS mmp,
       installs[recency_rank][2] AS install_date, len(installs) AS mmp_count
FROM (SELECT *, generate_subscripts(installs, 1) AS recency_rank FROM histories)
