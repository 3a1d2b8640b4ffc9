-- What one release adds to the log. `would_show` is what readers see if it is published.
WITH run AS (
    SELECT run_no, today AS run_date, records_sent, records_accepted, published_opportunities,
           CASE WHEN today < (SELECT max(run_date) FROM {{release_log}} WHERE outcome = 'published')
                    THEN 'refused'
                WHEN published THEN 'published'
                ELSE 'blocked'
           END AS outcome
    FROM {{settings}} JOIN {{gated_release}} USING (policy)
), written AS (
    SELECT run_no, updates.*, payload_hash
    FROM run, {{accepted_updates}} updates JOIN {{sync_changes}} ON id = crm_id
    WHERE outcome = 'published'
), shown AS (
    SELECT DISTINCT ON (id) id, product_signal__c, product_sales_motion__c,
           product_crm_sdk_mismatch__c, product_priority_rank__c, product_current_mmps__c,
           product_main_mmp__c, product_next_renewal_date__c, product_last_mmp_switch_date__c,
           product_app_count__c, product_home_app_count__c
    FROM (FROM crm_sync_target UNION ALL BY NAME FROM {{release_log}} UNION ALL BY NAME FROM written)
    ORDER BY id, run_no DESC NULLS LAST
)
SELECT * EXCLUDE (published_opportunities), {
           as_of: run_date,
           opportunities: published_opportunities,
           accounts: (SELECT count(*) FROM (FROM {{sync_payload}} INTERSECT FROM shown))
       } AS would_show
FROM run
UNION ALL BY NAME
FROM written
