SELECT year, month, coalesce(nullif(regexp_extract(agent, '^([^/]*)/', 1), ''), 'unknown') AS app,
       CASE WHEN agent LIKE '%; phone)%' THEN 'phone'
            WHEN agent LIKE '%; tablet)%' THEN 'tablet'
            WHEN agent LIKE '%; desktop)%' THEN 'desktop'
            WHEN agent LIKE '%; speaker)%' THEN 'speaker'
            WHEN agent LIKE '%; car)%' THEN 'car'
            ELSE 'unknown' END AS device,
       count(*) AS n_plays, count(DISTINCT user_id) AS n_listeners,
       count(DISTINCT session_id) AS n_sessions
FROM (SELECT *, replace(lower(user_agent), '"', '') AS agent FROM fact_songplays)
GROUP BY ALL
