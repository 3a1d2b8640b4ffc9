SELECT ifnull(signal, 'all') AS signal, ifnull(sales_motion, 'all') AS sales_motion,
       count(*) AS publishers, count(*) - count(crm_id) AS unlinked,
       count(*) - count(account_owner) AS unowned, count(crm_sdk_mismatch) AS mismatched,
       sum(publisher_active_arr)::BIGINT AS arr
FROM {{publisher_opportunities}}
GROUP BY CUBE (signal, sales_motion)
