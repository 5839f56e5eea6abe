SELECT * FROM landed_songs WHERE song_id IS NOT NULL AND artist_id IS NOT NULL
