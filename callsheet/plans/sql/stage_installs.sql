SELECT app_id, mmp, install_date::DATE AS install_date
FROM (SELECT nullif(trim(COLUMNS(*)), '') FROM sdk_installs)
