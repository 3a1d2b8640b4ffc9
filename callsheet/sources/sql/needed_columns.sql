-- The columns that a delivered file of each source must have.
SELECT source_name, unnest(names) AS column_name
FROM (VALUES
    ('app_identification',
     ['app_id', 'publisher_id', 'app_name', 'publisher_name', 'app_domain', 'publisher_domain']),
    ('app_category', ['app_id', 'app_category']),
    ('app_performance', ['app_id', 'system', 'downloads', 'users', 'revenue']),
    ('sdk_installs', ['app_id', 'mmp', 'install_date']),
    ('crm_accounts',
     ['crm_id', 'account_name', 'website', 'type', 'active_arr', 'last_activity_date', 'territory',
      'account_owner'])
) sources (source_name, names)
