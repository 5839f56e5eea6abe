SELECT * EXCLUDE landed_at FROM landed_songs
