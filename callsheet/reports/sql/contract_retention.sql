WITH contracts AS (
    SELECT mmp, current_app_count = 0 AS has_ended,
           if(has_ended, contract_end_date, today) - contract_start_date AS days
    FROM {{contract_periods}}, {{settings}}
), survival AS (
    SELECT mmp, ending.days,
           1 - count(*) FILTER (other.has_ended AND other.days = ending.days) / count(*) AS share
    FROM (SELECT DISTINCT mmp, days FROM contracts WHERE has_ended) ending
    JOIN contracts other USING (mmp)
    WHERE other.days >= ending.days
    GROUP BY ALL
), counted AS (
    SELECT mmp, contract_year, count(*) AS contracts,
           count(*) FILTER (has_ended AND days <= 365 * contract_year) AS ended,
           count(*) FILTER (days > 365 * contract_year) AS lasted
    FROM contracts, unnest([1, 2, 3, 4, 5]) years (contract_year)
    GROUP BY ALL
)
SELECT counted.*, ifnull(product(share), 1) AS retention
FROM counted LEFT JOIN survival ON survival.mmp = counted.mmp AND days <= 365 * contract_year
GROUP BY ALL
