SELECT session_id, min(user_id) AS user_id, min(ts) AS started_at, max(ts) AS ended_at,
       epoch(max(ts) - min(ts))::BIGINT AS duration_seconds, count(*) AS n_events,
       count(*) FILTER (page = 'NextSong') AS n_plays,
       count(*) FILTER (page = 'Advert') AS n_adverts,
       first(page ORDER BY ts, item_in_session, page) FILTER (page IS NOT NULL) AS entry_page,
       last(page ORDER BY ts, item_in_session, page) FILTER (page IS NOT NULL) AS exit_page
FROM stage_events
WHERE session_id IS NOT NULL AND ts IS NOT NULL
GROUP BY 1
