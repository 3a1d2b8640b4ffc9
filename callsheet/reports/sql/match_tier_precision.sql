SELECT ifnull(match_method, 'none') AS match_method, count(*) AS reviewed_pairs,
       count(*) FILTER (is_same) AS same_pairs, same_pairs / reviewed_pairs AS same_rate,
       same_pairs / nullif((SELECT count(*) FROM {{review_verdicts}} WHERE is_same), 0) AS share_of_same
FROM {{review_verdicts}} LEFT JOIN {{account_matches}} USING (crm_id, publisher_id)
GROUP BY 1
