WITH counts AS (
    SELECT f.location, artist_id, artist_name, a.location AS home, count(*) AS n_plays
    FROM fact_songplays AS f
    JOIN dim_artists AS a USING (artist_id)
    WHERE f.location IS NOT NULL
    GROUP BY ALL
)
SELECT location,
       (row_number() OVER (PARTITION BY location ORDER BY n_plays DESC, artist_id))::INTEGER
           AS position,
       artist_id, artist_name, n_plays,
       (n_plays / sum(n_plays) OVER (PARTITION BY location))
           / (sum(n_plays) OVER (PARTITION BY artist_id) / sum(n_plays) OVER ()) AS lift,
       (upper(replace(home, 'ß', 'SS')) = upper(replace(location, 'ß', 'SS'))) IS TRUE AS is_local
FROM counts
QUALIFY position <= 5
