WITH ordered AS (
    SELECT user_id, ts, level, row_number() OVER w AS n, lag(level) OVER w AS previous,
           count(*) OVER (PARTITION BY user_id) AS total
    FROM stage_events
    WHERE user_id IS NOT NULL AND ts IS NOT NULL AND level IS NOT NULL
    WINDOW w AS (PARTITION BY user_id ORDER BY ts, item_in_session, level)
)
SELECT user_id, (row_number() OVER w)::INTEGER AS version, level, ts AS valid_from,
       lead(ts) OVER w AS valid_to, lead(ts) OVER w IS NULL AS is_current,
       coalesce(lead(n) OVER w, total + 1) - n AS n_events
FROM ordered
WHERE level IS DISTINCT FROM previous
WINDOW w AS (PARTITION BY user_id ORDER BY n)
