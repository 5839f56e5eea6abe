SELECT * FROM dim_songs ORDER BY ALL
