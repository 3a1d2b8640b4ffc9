-- The most urgent of the signals that each publisher raises.
SELECT *,
       ['left_home_sdk', 'competitor_renewal', 'switched_to_competitor', 'adopted_home_sdk',
        'home_sdk_renewal'][list_position([
           apps_left_home_sdk > 0,
           competitor_apps_renewing > 0,
           apps_switched_to_competitor > 0,
           apps_adopted_home_sdk > 0 AND home_app_count < app_count,
           home_apps_renewing > 0
       ], true)] AS signal
FROM {{publisher_rollup}}
