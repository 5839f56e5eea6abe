SELECT user_id, max(ts) AS ts FROM stage_events WHERE user_id IS NOT NULL GROUP BY user_id
