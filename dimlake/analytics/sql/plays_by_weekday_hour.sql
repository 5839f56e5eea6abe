SELECT weekday, hour, count(*) AS n_plays, count(*) FILTER (level = 'free') AS n_free,
       count(*) FILTER (level = 'paid') AS n_paid,
       count(*) FILTER ((level IN ('free', 'paid')) IS NOT TRUE) AS n_other,
       count(DISTINCT user_id) AS n_listeners,
       count(*) / (SELECT count(*) FROM fact_songplays) AS share
FROM fact_songplays
JOIN dim_time USING (start_time)
GROUP BY 1, 2
