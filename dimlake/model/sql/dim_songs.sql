SELECT DISTINCT song_id, title, artist_id, artist_name, nullif(year, 0) AS year, duration
FROM stage_songs
WHERE song_id IS NOT NULL
