WITH streaks AS (
    SELECT user_id, min(day) AS first_day, max(day) AS last_day, count(*) AS n_days
    FROM (SELECT *, day - (row_number() OVER (PARTITION BY user_id ORDER BY day))::INTEGER AS island
          FROM listening_days)
    GROUP BY user_id, island
)
SELECT user_id, count(*)::INTEGER AS n_streaks, max(n_days)::INTEGER AS longest_days,
       first(first_day ORDER BY n_days DESC, first_day) AS streak_start,
       first(last_day ORDER BY n_days DESC, first_day) AS streak_end,
       coalesce(max(pause), 0)::INTEGER AS longest_break
FROM (SELECT *,
             first_day - lag(last_day) OVER (PARTITION BY user_id ORDER BY first_day) - 1 AS pause
      FROM streaks)
GROUP BY 1
