SELECT app_id, mmp, install_date, current_mmp_install_date AS home_since, publisher_id, crm_id,
       account_owner, publisher_arr_repeated AS active_arr
FROM {{stream_install_ingest}} JOIN {{golden_apps}} USING (app_id)
WHERE is_on_home AND mmp <> current_mmp AND install_date > current_mmp_install_date
