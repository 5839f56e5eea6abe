SELECT f.*, title, release_year, duration, artist_name, a.location AS artist_location, latitude,
       longitude, gender, current_level, hour, day, weekday, week
FROM fact_songplays AS f
LEFT JOIN (
    SELECT DISTINCT ON (song_id) song_id, title, year AS release_year, duration
    FROM dim_songs ORDER BY title, year, duration
) USING (song_id)
LEFT JOIN dim_artists AS a USING (artist_id)
LEFT JOIN (
    SELECT DISTINCT ON (user_id) user_id, gender, level AS current_level
    FROM dim_users ORDER BY gender, level
) USING (user_id)
LEFT JOIN dim_time USING (start_time)
