SELECT row_number() OVER (ORDER BY song_id, title, artist_id, artist_name, year, duration)
           AS song_key, *
FROM dim_songs
