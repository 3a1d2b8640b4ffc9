SELECT DISTINCT ON (publisher_id)
       publisher_id, switch_date AS last_switch_date, previous_mmp AS switched_from,
       current_mmp AS switched_to
FROM {{app_facts}}
WHERE is_recent_switch
ORDER BY publisher_id, switch_date DESC, downloads DESC NULLS FIRST, app_id DESC
