WITH top_apps AS (
    SELECT publisher_id, first(app_id ORDER BY revenue DESC NULLS LAST, app_id) AS top_app
    FROM {{stage_apps}} LEFT JOIN {{platform_pivot}} USING (app_id)
    GROUP BY ALL
)
SELECT app_id, publisher_id, app_id = top_app AS is_publisher_primary_row,
       if(app_id = top_app, active_arr, NULL) AS publisher_active_arr,
       active_arr AS publisher_arr_repeated
FROM {{stage_apps}} JOIN top_apps USING (publisher_id) JOIN {{publisher_crm}} USING (publisher_id)
