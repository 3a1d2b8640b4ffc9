SELECT check_name, violations, violations = 0 AS passed, max(violations) OVER () = 0 AS gate_passed
FROM (
    FROM {{check_grain_and_ranking}}
    UNION ALL BY NAME FROM {{check_reconciles}}
    UNION ALL BY NAME FROM {{check_golden_rows}}
    UNION ALL BY NAME FROM {{check_call_list_rows}}
    UNION ALL BY NAME FROM {{check_groups}}
    UNION ALL BY NAME FROM {{check_membership}}
)
