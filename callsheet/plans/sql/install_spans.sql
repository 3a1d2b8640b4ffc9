SELECT own.app_id, own.recency_rank, publisher_id, own.mmp, own.install_date AS span_start,
       coalesce(newer.install_date, DATE '9999-12-31') AS span_end
FROM {{stage_apps}} apps
JOIN {{installs_as_of}} own ON own.app_id = apps.app_id
LEFT JOIN {{installs_as_of}} newer
    ON newer.app_id = own.app_id AND newer.recency_rank = own.recency_rank - 1
