WITH RECURSIVE credits AS (
    SELECT DISTINCT artist_id, artist_key FROM keyed_songs WHERE artist_id IS NOT NULL
),
reachable(artist_id, other) AS (
    SELECT artist_id, artist_id FROM credits
    UNION
    SELECT r.artist_id, b.artist_id
    FROM reachable AS r
    JOIN credits AS a ON a.artist_id = r.other
    JOIN credits AS b USING (artist_key)
)
SELECT r.artist_id, min(other) AS group_id, count(DISTINCT other) AS n_ids,
       count(DISTINCT artist_key) AS n_names
FROM reachable AS r
JOIN credits AS c ON c.artist_id = r.other
GROUP BY 1
