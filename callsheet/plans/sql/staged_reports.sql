-- Every row of the install feed, trimmed, and whether it names a whole install.
SELECT *, app_id IS NOT NULL AND mmp IS NOT NULL AND install_date IS NOT NULL AS is_usable
FROM (
    SELECT report_id, nullif(trim(COLUMNS(['app_id', 'publisher_id', 'mmp'])), ''), install_date,
           updated_at, received_at
    FROM sdk_install_feed
)
