WITH heard AS (
    SELECT *, count(*) OVER (PARTITION BY artist_id) AS n
    FROM (SELECT DISTINCT session_id, artist_id FROM fact_songplays)
    WHERE session_id IS NOT NULL AND artist_id IS NOT NULL
),
pairs AS (
    SELECT a.artist_id, b.artist_id AS other_artist_id, count(*) AS shared_sessions,
           count(*) / (a.n + b.n - count(*)) AS jaccard
    FROM heard AS a
    JOIN heard AS b ON a.session_id = b.session_id AND a.artist_id <> b.artist_id
    GROUP BY a.artist_id, b.artist_id, a.n, b.n
    HAVING count(*) >= 2
)
SELECT artist_id,
       (row_number() OVER (PARTITION BY artist_id ORDER BY jaccard DESC, other_artist_id))::INTEGER
           AS position,
       other_artist_id, shared_sessions, jaccard
FROM pairs
QUALIFY position <= 10
