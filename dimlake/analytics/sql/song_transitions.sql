SELECT artist_key AS from_artist_key, title_key AS from_title_key, to_artist_key, to_title_key,
       count(*) AS n_moves,
       count(*) / sum(count(*)) OVER (PARTITION BY artist_key, title_key) AS probability
FROM plays_in_sequence
WHERE next_ts IS NOT NULL
GROUP BY 1, 2, 3, 4
