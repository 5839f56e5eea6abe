SELECT ts, session_id, artist, song, song_id, artist_id, s.title IS NOT NULL AS "matched"
FROM plays
LEFT JOIN keyed_songs AS s USING (artist_key, title_key)
