SELECT artist_key, title_key, count(*) AS n_plays, count(DISTINCT user_id) AS n_listeners,
       min(ts) AS first_played, max(ts) AS last_played,
       (artist_key IN (SELECT artist_key FROM keyed_songs)) IS TRUE AS artist_known
FROM plays
ANTI JOIN keyed_songs USING (artist_key, title_key)
WHERE artist_key IS NOT NULL AND title_key IS NOT NULL
GROUP BY 1, 2
