SELECT start_time::DATE AS play_date, song_id, count(*) AS n_plays
FROM fact_songplays
WHERE song_id IS NOT NULL
GROUP BY ALL
