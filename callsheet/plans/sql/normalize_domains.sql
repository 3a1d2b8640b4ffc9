SELECT side, record_id, if(host LIKE '%.%', host, NULL) AS domain_key
FROM (
    SELECT *, regexp_extract(lower(trim(site)), '^([a-z]+://)?(www\.)?([^/?#]*)', 3) AS host
    FROM {{company_fields}}
)
