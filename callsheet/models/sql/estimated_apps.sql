-- The apps that the revenue model gives an estimate for.
SELECT app_id, if(revenue IS NULL, 'missing', 'test') AS row_kind, revenue
FROM {{stage_apps}} LEFT JOIN {{platform_pivot}} USING (app_id)
WHERE revenue IS NULL OR (revenue >= 0 AND app_id[-1] IN ('0', '5'))
