-- The log after one more release.
FROM {{release_log}}
UNION ALL BY NAME
FROM {{release_entries settings=next_release_settings sent_state=released_state}}
