-- The flag for each account type, by whether any app is on the home vendor and any came from it.
SELECT *
FROM (VALUES
    ('Customer', false, false, 'customer_without_home_sdk'),
    ('Customer', false, true, 'customer_without_home_sdk'),
    ('Prospect', false, true, 'prospect_left_home_sdk'),
    ('Prospect', true, true, 'prospect_left_home_sdk'),
    ('Prospect', true, false, 'prospect_on_home_sdk'),
    ('Churned', true, false, 'churned_on_home_sdk'),
    ('Churned', true, true, 'churned_on_home_sdk')
) rules (crm_type, any_on_home, any_from_home, due_flag)
