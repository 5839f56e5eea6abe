SELECT grouping(month_start, level, gender)::INTEGER AS rolled_up, month_start, level, gender,
       count(*) AS n_plays, count(DISTINCT user_id) AS n_listeners,
       count(DISTINCT song_id) AS n_songs
FROM (SELECT *, make_date(year, month, 1) AS month_start FROM fact_songplays)
LEFT JOIN (SELECT user_id, min(gender) AS gender FROM dim_users GROUP BY 1) USING (user_id)
GROUP BY CUBE (month_start, level, gender)
HAVING count(*) > 0
