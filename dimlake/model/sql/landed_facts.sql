-- Fact rows without their key, with the time at which each play landed.
SELECT ts AS start_time, year(ts)::INTEGER AS year, month(ts)::INTEGER AS month, user_id, level,
       song_id, artist_id, session_id, location, user_agent, p.landed_at
FROM plays AS p
LEFT JOIN keyed_songs USING (artist_key, title_key)
