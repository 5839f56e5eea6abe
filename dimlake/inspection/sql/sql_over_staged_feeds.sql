SELECT page, status, count(*) AS n_events, count(DISTINCT user_id) AS n_users,
       count(*) FILTER (artist_key IN (SELECT artist_key FROM keyed_songs)) AS n_known_artist,
       max(ts) AS last_ts
FROM keyed_events
GROUP BY page, status
