WITH RECURSIVE rates AS (
    SELECT earlier.mmp, later.mmp AS next_mmp,
           count(*) / sum(count(*)) OVER (PARTITION BY earlier.mmp) AS rate
    FROM {{month_end_vendors}} earlier
    JOIN {{month_end_vendors}} later
        ON later.app_id = earlier.app_id AND later.month_end = last_day(earlier.month_end + 1)
    WHERE earlier.month_end >= DATE '2025-08-31'
    GROUP BY earlier.mmp, later.mmp
), levels AS (
    SELECT 0 AS months_ahead, mmp, count(*) FILTER (recency_rank = 1)::DOUBLE AS expected_apps
    FROM {{install_spans}}
    GROUP BY mmp
    UNION ALL
    SELECT months_ahead + 1, vendor,
           sum(if(ifnull(next_mmp, mmp) = vendor, expected_apps * ifnull(rate, 1), 0))
    FROM levels LEFT JOIN rates USING (mmp), (SELECT DISTINCT mmp AS vendor FROM {{install_spans}})
    WHERE months_ahead < 24
    GROUP BY 1, 2
)
SELECT *, expected_apps / sum(expected_apps) OVER (PARTITION BY months_ahead) AS app_share FROM levels
