WITH footprints AS (
    SELECT publisher_id, current_mmp AS mmp, sum(ifnull(downloads, 0))::BIGINT AS downloads,
           count(*) AS app_count, max(current_mmp_install_date) AS latest_install
    FROM {{app_facts}}
    WHERE current_mmp IS NOT NULL
    GROUP BY ALL
), totals AS (
    SELECT publisher_id, nullif(sum(downloads), 0) AS total FROM footprints GROUP BY ALL
)
SELECT footprints.*, round(downloads::HUGEINT * 100 / total)::BIGINT AS downloads_share_pct
FROM footprints JOIN totals USING (publisher_id)
