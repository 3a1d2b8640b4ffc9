SELECT publisher_id,
       CASE WHEN earlier.signal IS NULL THEN 'entered'
            WHEN later.signal IS NULL THEN 'left'
            WHEN earlier.signal <> later.signal THEN 'signal_changed'
            WHEN earlier.rank <> later.rank THEN 'rank_changed'
            ELSE 'unchanged'
       END AS change_kind,
       earlier.signal AS old_signal, later.signal AS new_signal,
       earlier.rank AS old_rank, later.rank AS new_rank, earlier.rank - later.rank AS rank_gain
FROM {{publisher_opportunities}} earlier
FULL JOIN {{publisher_opportunities settings=follow_up_settings}} later USING (publisher_id)
