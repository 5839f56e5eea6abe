WITH refreshes(is_new, until) AS (
    VALUES (false, TIMESTAMP '2025-02-01'), (true, TIMESTAMP 'infinity')
),
songs AS (SELECT * FROM landed_songs JOIN refreshes ON landed_at < until),
events AS (SELECT * FROM landed_events JOIN refreshes ON landed_at < until WHERE ts IS NOT NULL),
dimension_rows AS (
    SELECT is_new, 'dim_songs' AS table_name, song_id AS key,
           json_array(title, artist_id, artist_name, nullif(year, 0), duration)::VARCHAR AS rest
    FROM songs
    UNION
    SELECT is_new, 'dim_artists', artist_id,
           json_array(artist_name, artist_location, artist_latitude, artist_longitude)::VARCHAR
    FROM songs
    QUALIFY row_number() OVER (PARTITION BY is_new, artist_id
                               ORDER BY year DESC NULLS LAST, song_id, artist_name, artist_location,
                                        artist_latitude, artist_longitude) = 1
    UNION
    SELECT is_new, 'dim_users', user_id::VARCHAR,
           json_array(first_name, last_name, gender, level)::VARCHAR
    FROM events
    QUALIFY ts = max(ts) OVER (PARTITION BY is_new, user_id)
    UNION
    SELECT is_new, 'dim_time', ts::VARCHAR, '' FROM events WHERE page = 'NextSong'
),
keys AS (
    SELECT table_name, list(rest ORDER BY rest) FILTER (NOT is_new) AS old_rows,
           list(rest ORDER BY rest) FILTER (is_new) AS new_rows
    FROM dimension_rows
    WHERE key IS NOT NULL
    GROUP BY table_name, key
)
SELECT table_name, count(*) FILTER (old_rows IS NULL) AS n_added,
       count(*) FILTER (new_rows IS NULL) AS n_removed,
       count(*) FILTER (old_rows <> new_rows) AS n_changed,
       count(*) FILTER (old_rows = new_rows) AS n_unchanged
FROM keys
GROUP BY 1
