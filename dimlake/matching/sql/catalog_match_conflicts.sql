WITH shared AS (
    SELECT artist_key, title_key, count(*) AS n_records, count(DISTINCT song_id) AS n_song_ids
    FROM keyed_songs
    WHERE artist_key IS NOT NULL AND title_key IS NOT NULL
    GROUP BY ALL
    HAVING count(*) > 1
)
SELECT artist_key, title_key, n_records, n_song_ids, count(ts) AS n_plays,
       count(ts) * (n_records - 1) AS extra_fact_rows
FROM shared
LEFT JOIN plays USING (artist_key, title_key)
GROUP BY 1, 2, 3, 4
