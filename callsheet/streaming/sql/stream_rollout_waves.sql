WITH sightings AS (
    SELECT DISTINCT publisher_id, mmp, install_date, app_id
    FROM {{staged_reports}}
    WHERE is_usable AND publisher_id IS NOT NULL
), gaps AS (
    SELECT *, install_date - lag(install_date) OVER (PARTITION BY publisher_id, mmp ORDER BY install_date) AS gap
    FROM sightings
), numbered AS (
    SELECT *, count(*) FILTER (gap > 45) OVER (PARTITION BY publisher_id, mmp ORDER BY install_date) AS wave
    FROM gaps
)
SELECT publisher_id, mmp, min(install_date) AS wave_start, max(install_date) AS wave_end,
       count(DISTINCT app_id) AS apps
FROM numbered
GROUP BY publisher_id, mmp, wave
HAVING apps > 1
