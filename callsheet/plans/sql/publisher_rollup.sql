SELECT publisher_id, min(publisher_name) AS publisher_name, min(publisher_domain) AS publisher_domain,
       count(*) AS app_count, count(*) FILTER (current_mmp = home) AS home_app_count,
       sum(downloads)::BIGINT AS downloads, sum(users)::BIGINT AS users, sum(revenue) AS revenue,
       count(arrived_at) AS apps_switched_recently,
       count(arrived_at) FILTER (previous_mmp = home) AS apps_left_home_sdk,
       count(*) FILTER (arrived_at = home) AS apps_adopted_home_sdk,
       count(*) FILTER (arrived_at <> home) AS apps_switched_to_competitor,
       count(renewing_with) AS apps_renewing_in_window,
       count(*) FILTER (renewing_with = home) AS home_apps_renewing,
       count(*) FILTER (renewing_with <> home) AS competitor_apps_renewing,
       min(next_renewal_date) AS next_renewal_date,
       first(current_mmp ORDER BY apps.next_renewal_date, apps.downloads DESC, app_id) AS next_renewal_mmp,
       min(next_renewal_date) FILTER (current_mmp = main_mmp) AS main_mmp_next_renewal_date
FROM (
    SELECT *, if(is_recent_switch, current_mmp, NULL) AS arrived_at,
           if(is_in_renewal_window, current_mmp, NULL) AS renewing_with
    FROM {{app_facts}}
) apps
LEFT JOIN {{publisher_main_vendor}} USING (publisher_id), {{settings}}
GROUP BY publisher_id
