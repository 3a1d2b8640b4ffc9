SELECT publisher_name, publisher_main_mmp, account_type, account_owner,
       nullif(array_to_string(list_sort(list_distinct(list(app_category))), ', '), '') AS categories,
       count(app_id) AS apps, sum(downloads)::BIGINT AS downloads, sum(revenue) AS revenue,
       sum(publisher_active_arr)::BIGINT AS arr, min(next_renewal_date) AS next_renewal
FROM {{golden_apps}}
GROUP BY 1, 2, 3, 4
