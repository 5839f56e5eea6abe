WITH usable AS (
    SELECT *, CASE WHEN landed_at < '2025-01-01' THEN 'early' ELSE 'late' END AS wave
    FROM keyed_songs
    QUALIFY wave = min(wave) OVER (PARTITION BY artist_key, title_key)
)
SELECT ts AS start_time, year(ts)::INTEGER AS year, month(ts)::INTEGER AS month, user_id, level,
       song_id, artist_id, session_id, location, user_agent, coalesce(wave, 'none') AS matched_in
FROM plays
LEFT JOIN usable USING (artist_key, title_key)
