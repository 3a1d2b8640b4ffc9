-- The number, policy and parameters of the first scheduled release that is not in the log.
SELECT schedule.*, defaults.* EXCLUDE (today)
FROM {{settings}} defaults, (VALUES
    (1, DATE '2026-09-14', 'lenient'), (2, DATE '2026-10-02', 'strict'),
    (3, DATE '2026-09-28', 'lenient'), (4, DATE '2026-09-21', 'lenient'),
    (5, DATE '2026-09-28', 'lenient')
) schedule (run_no, today, policy)
WHERE run_no = (SELECT count(outcome) + 1 FROM {{release_log}})
