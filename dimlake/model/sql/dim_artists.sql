SELECT artist_id, artist_name, artist_location AS location, artist_latitude AS latitude,
       artist_longitude AS longitude
FROM stage_songs
WHERE artist_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY artist_id
                           ORDER BY year DESC NULLS LAST, song_id, artist_name, artist_location,
                                    artist_latitude, artist_longitude) = 1
