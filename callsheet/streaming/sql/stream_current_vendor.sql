SELECT app_id,
       max(mmp) FILTER (recency_rank = 1) AS current_mmp,
       max(install_date) AS current_mmp_install_date,
       max(mmp) FILTER (recency_rank = 2) AS previous_mmp,
       max(install_date) FILTER (recency_rank = 2) AS previous_mmp_install_date,
       count(*) AS install_count
FROM {{installs_as_of stage_installs=distinct_installs settings=follow_up_settings}}
GROUP BY app_id
