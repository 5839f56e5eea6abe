SELECT DISTINCT user_id, level, location FROM stage_events
