SELECT ts AS start_time, year(ts)::INTEGER AS year, month(ts)::INTEGER AS month, user_id, level,
       song_id, artist_id, session_id, location, user_agent,
       count(DISTINCT song_id) OVER (PARTITION BY play) AS n_candidates
FROM (SELECT row_number() OVER () AS play, * FROM plays)
LEFT JOIN (SELECT * FROM keyed_songs WHERE song_id IS NOT NULL) USING (artist_key, title_key)
QUALIFY row_number() OVER (
    PARTITION BY play
    ORDER BY CASE WHEN isfinite(duration - length) THEN abs(duration - length) END,
             song_id, artist_id) = 1
