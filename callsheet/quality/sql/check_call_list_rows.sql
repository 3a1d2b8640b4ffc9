-- Each rule is stated as what must hold; a row breaks it where that is false.
WITH verdicts AS (
    SELECT unnest(map_entries(MAP {
        'has_signal':
            signal || sales_motion IS NOT NULL AND (is_approaching_renewal OR is_recent_switcher),
        'all_home_only_renewal':
            home_app_count <> app_count OR (is_approaching_renewal AND signal = 'home_sdk_renewal'),
        'customer_not_new_business': (sales_motion = 'existing_customer') = (account_type = 'Customer'),
        'motion_follows_crm': sales_motion = ifnull(due_motion, if(
            crm_id IS NOT NULL OR possible_crm_account_name IS NULL, 'new_business', 'verify_crm_account'
        )),
        'possible_is_verified': sales_motion = 'verify_crm_account' OR possible_crm_account_name IS NULL,
        'leaver_has_flag':
            signal <> 'left_home_sdk' OR sales_motion <> 'new_business'
            OR ifnull(crm_sdk_mismatch, '') = 'prospect_left_home_sdk',
        'renewal_flag': is_approaching_renewal = (days_to_renewal <= window_days),
        'score_is_weighted':
            volume_percentile BETWEEN 0 AND 1 AND revenue_percentile BETWEEN 0 AND 1
            AND abs(all_parts * performance_score::DECIMAL(12, 8)
                    - weight_parts * volume_percentile::DECIMAL(12, 8)
                    - (all_parts - weight_parts) * revenue_percentile::DECIMAL(12, 8)) <= all_parts * 0.001
    }), recursive := true)
    FROM {{publisher_opportunities}} LEFT JOIN {{motion_rules}} USING (account_type), {{settings}}
)
SELECT key AS check_name, count(*) AS checked, count(*) FILTER (NOT value) AS violations
FROM verdicts
GROUP BY key
