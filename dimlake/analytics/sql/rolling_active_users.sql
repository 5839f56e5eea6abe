SELECT activity_date, count(DISTINCT user_id) FILTER (day = activity_date) AS active_1d,
       count(DISTINCT user_id) FILTER (day > activity_date - 7) AS active_7d,
       count(DISTINCT user_id) AS active_28d,
       count(DISTINCT user_id) FILTER (first_day = activity_date) AS new_users,
       active_1d / active_28d AS stickiness
FROM (SELECT DISTINCT day AS activity_date FROM listening_days)
JOIN (SELECT *, min(day) OVER (PARTITION BY user_id) AS first_day FROM listening_days)
    ON day BETWEEN activity_date - 27 AND activity_date
GROUP BY 1
