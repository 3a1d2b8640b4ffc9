SELECT table_name, record_id,
       CASE WHEN earlier.fields IS NULL THEN 'inserted'
            WHEN later.fields IS NULL THEN 'deleted'
            ELSE 'updated'
       END AS change_kind,
       if(change_kind = 'updated', array_to_string(list_sort([
           name FOR name IN json_keys(later.fields)
           IF (earlier.fields ->> name) IS DISTINCT FROM (later.fields ->> name)
       ]), ', '), NULL) AS changed_columns,
       later.crm_id, later.publisher_active_arr, later.downloads, later.next_renewal_date
FROM {{business_rows settings=follow_up_settings}} earlier
FULL JOIN {{business_rows stage_accounts=crm_incremental_merge stage_installs=installs_incremental_load
                          stage_performance=refreshed_performance settings=follow_up_settings}} later
    USING (table_name, record_id)
WHERE earlier.fields::VARCHAR IS DISTINCT FROM later.fields::VARCHAR
