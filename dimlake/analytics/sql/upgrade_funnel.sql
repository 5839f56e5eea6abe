WITH RECURSIVE steps(step, step_name, step_page, step_level) AS (
    VALUES (1, 'free_play', 'NextSong', 'free'), (2, 'saw_offer', 'Upgrade', NULL),
           (3, 'confirmed', 'ConfirmUpgrade', NULL), (4, 'paid_play', 'NextSong', 'paid')
),
tries AS (
    SELECT user_id, step, ts
    FROM stage_events
    JOIN steps ON page = step_page AND (step_level IS NULL OR level = step_level)
    WHERE user_id IS NOT NULL AND ts IS NOT NULL
),
reached(user_id, step, reached_at, wait) AS (
    SELECT user_id, step, min(ts), NULL::DOUBLE FROM tries WHERE step = 1 GROUP BY 1, 2
    UNION ALL
    SELECT t.user_id, t.step, min(ts), min(epoch(ts - reached_at))
    FROM reached AS r
    JOIN tries AS t ON t.user_id = r.user_id AND t.step = r.step + 1 AND ts >= reached_at
    GROUP BY 1, 2
)
SELECT step, step_name, count(user_id) AS n_users,
       count(user_id) / nullif(lag(count(user_id)) OVER (ORDER BY step), 0) AS conversion,
       avg(wait) AS mean_seconds
FROM steps
LEFT JOIN reached USING (step)
GROUP BY 1, 2
