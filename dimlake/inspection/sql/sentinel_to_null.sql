SELECT song_id, year, CASE WHEN year <> 0 THEN year END AS known_year FROM stage_songs
