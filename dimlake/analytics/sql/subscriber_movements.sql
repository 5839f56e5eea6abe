WITH stated AS (
    SELECT user_id, ts, item_in_session, ts::DATE AS day,
           CASE WHEN page = 'CloseAccount' THEN 'closed'
                WHEN level IN ('free', 'paid') THEN level END AS state
    FROM stage_events
    WHERE user_id IS NOT NULL AND ts IS NOT NULL AND state IS NOT NULL
),
numbered AS (
    SELECT *, row_number() OVER (ORDER BY ts, item_in_session NULLS LAST,
                                          list_position(['free', 'paid', 'closed'], state)) AS n
    FROM stated
),
day_ends AS (
    SELECT activity_date, arg_max(state, n) AS now,
           coalesce(arg_max(state, n) FILTER (day < activity_date), 'none') AS was
    FROM (SELECT DISTINCT day AS activity_date FROM stated)
    JOIN numbered ON day <= activity_date
    GROUP BY activity_date, user_id
)
SELECT activity_date,
       count(*) FILTER (now = 'free') AS n_free,
       count(*) FILTER (now = 'paid') AS n_paid,
       count(*) FILTER (was IN ('none', 'closed') AND now = 'paid') AS n_joined_paid,
       count(*) FILTER (was = 'free' AND now = 'paid') AS n_upgraded,
       count(*) FILTER (was = 'paid' AND now = 'free') AS n_downgraded,
       count(*) FILTER (was = 'paid' AND now = 'closed') AS n_closed_paid
FROM day_ends
GROUP BY 1
