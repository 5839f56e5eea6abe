SELECT DISTINCT user_id, ts, page, level FROM stage_events JOIN group_max USING (user_id, ts)
