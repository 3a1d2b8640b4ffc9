-- The apps that the switch model scores, and whether they went on to install another vendor.
SELECT app_id, current_mmp,
       bool_or(mmp <> current_mmp AND install_date > DATE '2025-09-14') AS switched
FROM {{app_switches settings=year_ago_settings}} JOIN {{installs_as_of}} USING (app_id)
GROUP BY ALL
