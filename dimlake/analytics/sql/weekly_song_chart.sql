WITH chart AS (
    SELECT *, (row_number() OVER (PARTITION BY week_start ORDER BY n_plays DESC, song_id))::INTEGER
                  AS position
    FROM (SELECT date_trunc('week', start_time)::DATE AS week_start, song_id, count(*) AS n_plays,
                 count(DISTINCT user_id) AS n_listeners
          FROM fact_songplays WHERE song_id IS NOT NULL GROUP BY ALL)
    QUALIFY position <= 100
)
SELECT c.week_start, c.position, c.song_id,
       (SELECT min(title) FROM dim_songs WHERE song_id = c.song_id) AS title,
       c.n_plays, c.n_listeners, p.position AS previous_position
FROM chart AS c
LEFT JOIN chart AS p ON p.song_id = c.song_id AND p.week_start = c.week_start - 7
