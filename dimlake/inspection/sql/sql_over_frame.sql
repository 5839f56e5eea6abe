SELECT year, count(DISTINCT song_id) AS n_songs, max(duration) AS longest
FROM dim_songs
WHERE year IS NOT NULL
GROUP BY year
