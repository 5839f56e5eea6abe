SELECT start_time::DATE AS play_date, level, count(*) AS n_plays, count(song_id) AS n_matched,
       count(DISTINCT user_id) AS n_listeners
FROM fact_songplays
WHERE start_time >= '2024-12-24' AND start_time < '2025-01-08'
GROUP BY ALL
