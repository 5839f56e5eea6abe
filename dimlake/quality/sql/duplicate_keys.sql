SELECT table_name, key_value, count(*) AS n_rows
FROM (
    SELECT 'dim_songs' AS table_name, song_id AS key_value FROM dim_songs
    UNION ALL SELECT 'dim_artists', artist_id FROM dim_artists
    UNION ALL SELECT 'dim_users', user_id::VARCHAR FROM dim_users
    UNION ALL SELECT 'dim_time', start_time::VARCHAR FROM dim_time
)
GROUP BY ALL
HAVING count(*) > 1
