SELECT session_id,
       lag(item_in_session, 1, -1) OVER (PARTITION BY session_id ORDER BY item_in_session) + 1
           AS gap_start,
       item_in_session - 1 AS gap_end, gap_end::BIGINT - gap_start + 1 AS n_missing
FROM (SELECT DISTINCT session_id, item_in_session FROM stage_events)
WHERE session_id IS NOT NULL AND item_in_session >= 0
QUALIFY n_missing > 0
