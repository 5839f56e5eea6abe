WITH favourites AS (
    SELECT user_id, first(artist_id ORDER BY n DESC, artist_id) AS top_artist_id
    FROM (SELECT user_id, artist_id, count(*) AS n
          FROM fact_songplays WHERE artist_id IS NOT NULL GROUP BY ALL)
    GROUP BY 1
)
SELECT user_id, count(*) AS n_plays, count(DISTINCT song_id) AS n_songs,
       count(DISTINCT artist_id) AS n_artists, count(DISTINCT session_id) AS n_sessions,
       count(DISTINCT start_time::DATE) AS n_days, min(start_time) AS first_play,
       max(start_time) AS last_play, top_artist_id,
       count(*) FILTER (level = 'paid') / count(*) AS paid_share
FROM fact_songplays
LEFT JOIN favourites USING (user_id)
WHERE user_id IS NOT NULL
GROUP BY user_id, top_artist_id
