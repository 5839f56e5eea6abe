SELECT artist_key, title_key, count(*) AS n_plays, count(next_ts) AS n_judged,
       count(*) FILTER (next_ts < ts + INTERVAL 30 SECONDS) AS n_skipped,
       n_skipped / nullif(n_judged, 0) AS skip_rate
FROM plays_in_sequence
GROUP BY 1, 2
