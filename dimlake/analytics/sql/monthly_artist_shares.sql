WITH counts AS (
    SELECT year, month, artist_id, artist_name, count(*) AS n_plays,
           count(*) FILTER (level = 'paid') AS n_paid_plays, count(DISTINCT user_id) AS n_listeners
    FROM fact_songplays
    JOIN dim_artists USING (artist_id)
    GROUP BY ALL
)
SELECT *, n_plays / sum(n_plays) OVER (PARTITION BY year, month) AS share,
       sum(n_plays) OVER (PARTITION BY year, month ORDER BY n_plays DESC, artist_id)
           / sum(n_plays) OVER (PARTITION BY year, month) AS running_share
FROM counts
