WITH fields AS (
    FROM {{payload_fields}}
    UNION ALL FROM {{payload_fields settings=day_before_settings}}
    UNION ALL FROM {{payload_fields settings=day_before_settings*2}}
    UNION ALL FROM {{payload_fields settings=day_before_settings*3}}
    UNION ALL FROM {{payload_fields settings=day_before_settings*4}}
    UNION ALL FROM {{payload_fields settings=day_before_settings*5}}
    UNION ALL FROM {{payload_fields settings=day_before_settings*6}}
), changes AS (
    SELECT later.today, field_name, later.value IS DISTINCT FROM earlier.value AS has_changed,
           count_if(has_changed) OVER (PARTITION BY later.today, crm_id) AS causes
    FROM fields later JOIN fields earlier USING (crm_id, field_name)
    WHERE later.today = earlier.today + 1
)
SELECT today AS as_of_date, field_name, count(*) FILTER (has_changed) AS changed_records,
       count(*) FILTER (has_changed AND causes = 1) AS sole_cause_records,
       count(*) FILTER (causes > 0) AS resent_records,
       sole_cause_records / nullif(resent_records, 0) AS sole_cause_share
FROM changes
GROUP BY today, field_name
