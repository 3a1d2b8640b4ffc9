SELECT app_id, system, downloads::BIGINT AS downloads, users::BIGINT AS users,
       revenue::DECIMAL(18, 2) AS revenue
FROM (SELECT nullif(trim(COLUMNS(*)), '') FROM app_performance)
