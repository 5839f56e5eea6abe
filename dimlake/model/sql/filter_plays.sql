SELECT * EXCLUDE (landed_at, artist_key, title_key) FROM plays
