SELECT DISTINCT user_id, first_name, last_name, gender, level, ts AS last_seen
FROM stage_events AS e
WHERE ts = (SELECT max(ts) FROM stage_events WHERE user_id = e.user_id)
