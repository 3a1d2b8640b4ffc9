SELECT publisher_id, earlier.crm_sdk_mismatch AS old_flag, later.crm_sdk_mismatch AS new_flag,
       earlier.crm_type AS old_crm_type, later.crm_type AS new_crm_type,
       ['both', 'crm', 'sdk', 'either'][
           1 + (crm_only.crm_sdk_mismatch IS NOT DISTINCT FROM new_flag)::INT
           + 2 * (sdk_only.crm_sdk_mismatch IS NOT DISTINCT FROM new_flag)::INT
       ] AS cause
FROM {{crm_sdk_mismatch}} earlier
JOIN {{crm_sdk_mismatch stage_accounts=crm_incremental_merge}} crm_only USING (publisher_id)
JOIN {{crm_sdk_mismatch stage_installs=installs_incremental_load settings=follow_up_settings}} sdk_only
    USING (publisher_id)
JOIN {{crm_sdk_mismatch stage_accounts=crm_incremental_merge stage_installs=installs_incremental_load
                        settings=follow_up_settings}} later USING (publisher_id)
WHERE old_flag IS DISTINCT FROM new_flag
