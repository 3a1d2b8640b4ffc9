WITH histories AS (
    SELECT app_id,
           list(mmp ORDER BY recency_rank) AS vendors,
           list(install_date ORDER BY recency_rank) AS dates,
           list(format('{} {}', mmp, install_date) ORDER BY recency_rank DESC) AS steps
    FROM {{installs_as_of}} SEMI JOIN {{stage_apps}} USING (app_id)
    GROUP BY app_id
)
SELECT app_id, vendors[1] AS current_mmp, dates[1] AS current_mmp_install_date,
       vendors[1] = home AS is_on_home,
       vendors[2] AS previous_mmp, dates[2] AS previous_mmp_install_date,
       len(vendors) AS mmp_count, array_to_string(steps, ' → ') AS mmp_history,
       vendors[2] IS NOT NULL AS has_switched_mmp,
       if(has_switched_mmp, dates[1], NULL) AS switch_date,
       today - switch_date AS days_since_switch,
       has_switched_mmp AND dates[1] + recent_days >= today AS is_recent_switch
FROM histories, {{settings}}
