SELECT artist_id, year, song_id, title
FROM stage_songs
WHERE artist_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY artist_id ORDER BY year DESC NULLS LAST, song_id, title) = 1
