SELECT user_id, first_name, last_name, gender, level,
       min(ts) OVER (PARTITION BY user_id) AS first_seen, ts AS last_seen
FROM stage_events
WHERE user_id IS NOT NULL AND ts IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY user_id
                           ORDER BY ts DESC, item_in_session DESC NULLS LAST, first_name,
                                    last_name, gender, level) = 1
