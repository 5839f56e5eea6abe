SELECT song_id, artist_name, title, artist_key, title_key FROM keyed_songs
