SELECT CASE 0 WHEN grouping(territory) THEN 'territory'
              WHEN grouping(account_owner) THEN 'account_owner'
              WHEN grouping(account_type) THEN 'account_type'
              ELSE 'total'
       END AS dimension,
       coalesce(territory, account_owner, account_type) AS dimension_value,
       count(*) AS publishers, count(crm_id) AS linked_publishers, sum(active_arr)::BIGINT AS arr
FROM {{publisher_crm}}
GROUP BY GROUPING SETS ((territory), (account_owner), (account_type), ())
