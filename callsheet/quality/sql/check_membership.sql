WITH publishers AS (
    SELECT publisher_id, list_distinct(list(current_mmp)) AS vendors,
           max(is_in_renewal_window) OR (max(is_recent_switch) AND NOT min(is_on_home)) AS is_eligible,
           max(is_recent_switch AND previous_mmp = home) AS has_leaver
    FROM {{golden_apps}}, {{settings}}
    GROUP BY publisher_id
), calls AS (
    FROM {{publisher_opportunities}} LEFT JOIN publishers USING (publisher_id)
), suggestions AS (
    SELECT possible_crm_id, count(*) OVER (PARTITION BY possible_crm_id) AS times
    FROM {{publisher_crm}}
    WHERE possible_crm_id IS NOT NULL
), starts AS (
    SELECT max(contract_start_date - 1 >= span_start AND contract_start_date <= span_end) AS is_late
    FROM (
        SELECT DISTINCT publisher_id, current_mmp AS mmp, contract_start_date
        FROM {{golden_apps}}
        WHERE contract_start_date IS NOT NULL
    )
    LEFT JOIN {{install_spans settings=uncut_settings}} USING (publisher_id, mmp)
    GROUP BY publisher_id, mmp, contract_start_date
)
SELECT 'possible_account_unused' AS check_name, count(*) AS checked,
       count(*) FILTER (times > 1 OR crm_id IS NOT NULL) AS violations
FROM suggestions LEFT JOIN (SELECT DISTINCT crm_id FROM {{publisher_crm}}) ON crm_id = possible_crm_id
UNION ALL
SELECT 'no_eligible_missing', count(*), count(*) FILTER (publisher_id NOT IN (SELECT publisher_id FROM calls))
FROM publishers
WHERE is_eligible
UNION ALL
SELECT 'main_vendor_is_current', count(*), count(*) FILTER (list_contains(vendors, main_mmp) IS NOT TRUE)
FROM calls
UNION ALL
SELECT 'left_signal_has_leaver', count(*), count(*) FILTER (has_leaver IS NOT TRUE)
FROM calls
WHERE signal = 'left_home_sdk'
UNION ALL
SELECT 'contract_start_unbroken', count(*), count(*) FILTER (is_late) FROM starts
