SELECT app_id,
       if(app_id IN (SELECT app_id FROM {{app_vendor_state}}), 'updated', 'inserted') AS change_kind,
       * EXCLUDE (app_id)
FROM (
    FROM {{app_vendor_state stage_installs=installs_incremental_load}}
    EXCEPT
    FROM {{app_vendor_state}}
)
