SELECT *, lead(ts) OVER w AS next_ts, lead(artist_key) OVER w AS to_artist_key,
       lead(title_key) OVER w AS to_title_key
FROM (SELECT DISTINCT session_id, ts, item_in_session, artist_key, title_key FROM plays)
WHERE session_id IS NOT NULL AND artist_key IS NOT NULL AND title_key IS NOT NULL
WINDOW w AS (PARTITION BY session_id ORDER BY ts, item_in_session, artist_key, title_key)
