SELECT song_id, title, artist_id, artist_name, year, duration,
       min(landed_at) OVER (PARTITION BY song_id) AS first_landed_at, landed_at AS last_landed_at
FROM (SELECT * REPLACE (nullif(year, 0) AS year) FROM landed_songs)
WHERE song_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY song_id
                           ORDER BY landed_at DESC, title, artist_id, artist_name, year,
                                    duration) = 1
