-- Every install in the extract or the feed, once.
FROM {{stage_installs}} UNION SELECT app_id, mmp, install_date FROM {{staged_reports}}
