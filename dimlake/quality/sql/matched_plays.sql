SELECT * FROM fact_songplays WHERE song_id IS NOT NULL
