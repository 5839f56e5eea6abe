WITH old_songs AS (SELECT * FROM landed_songs WHERE landed_at < '2025-02-01'),
old_events AS (SELECT * FROM landed_events WHERE landed_at < '2025-02-01' AND ts IS NOT NULL),
targets AS (
    SELECT 'dim_songs' AS dimension, song_id AS key
    FROM (SELECT DISTINCT song_id, title, artist_id, artist_name, nullif(year, 0), duration
          FROM old_songs)
    UNION ALL SELECT DISTINCT 'dim_artists', artist_id FROM old_songs
    UNION ALL SELECT 'dim_users', user_id::VARCHAR
    FROM (SELECT DISTINCT user_id, first_name, last_name, gender, level
          FROM old_events QUALIFY ts = max(ts) OVER (PARTITION BY user_id))
    UNION ALL SELECT DISTINCT 'dim_time', ts::VARCHAR FROM old_events WHERE page = 'NextSong'
),
pointers AS (
    SELECT unnest(['dim_songs', 'dim_artists', 'dim_users', 'dim_time']) AS dimension,
           unnest([song_id, artist_id, user_id::VARCHAR, start_time::VARCHAR]) AS key
    FROM fact_songplays
)
SELECT dimension, count(*) FILTER (key IS NULL) AS n_null,
       count(key) FILTER (n IS NULL) AS n_orphan, count(*) FILTER (n = 1) AS n_single,
       count(*) FILTER (n > 1) AS n_ambiguous
FROM pointers
LEFT JOIN (SELECT dimension, key, count(*) AS n FROM targets GROUP BY ALL) USING (dimension, key)
GROUP BY dimension
