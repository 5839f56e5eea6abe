SELECT row_number() OVER (ORDER BY start_time, user_id, level, song_id, artist_id, session_id,
                                   location, user_agent) AS songplay_id, *
FROM fact_songplays
