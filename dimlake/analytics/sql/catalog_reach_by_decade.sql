SELECT decade, count(DISTINCT song_id) AS n_songs,
       count(*) FILTER (start_time IS NULL) AS n_unplayed, count(start_time) AS n_plays,
       count(DISTINCT user_id) AS n_listeners
FROM (SELECT song_id, (floor(max(year) / 10) * 10)::INTEGER AS decade FROM dim_songs GROUP BY 1)
LEFT JOIN fact_songplays USING (song_id)
GROUP BY 1
