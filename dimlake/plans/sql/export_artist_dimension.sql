SELECT * FROM dim_artists
