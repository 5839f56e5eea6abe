WITH judged AS (
    SELECT landed_at, ts, (page = 'NextSong' AND ts IS NOT NULL) IS TRUE AS played,
           (SELECT count(*) FROM keyed_songs AS s
            WHERE s.artist_key = e.artist_key AND s.title_key = e.title_key) AS n
    FROM keyed_events AS e
)
SELECT landed_at::DATE AS landing_date, count(*) AS n_events,
       count(*) FILTER (ts IS NULL) AS n_no_time, count(ts) FILTER (NOT played) AS n_other_page,
       count(*) FILTER (played AND n = 0) AS n_unmatched,
       count(*) FILTER (played AND n = 1) AS n_single,
       count(*) FILTER (played AND n > 1) AS n_multiple,
       sum(CASE WHEN played THEN greatest(n, 1) ELSE 0 END)::BIGINT AS n_fact_rows
FROM judged
GROUP BY 1
