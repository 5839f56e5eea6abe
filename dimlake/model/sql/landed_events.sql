-- The staged log, with the time at which each record landed.
WITH cleaned AS (
    SELECT CASE WHEN regexp_matches(COLUMNS(* EXCLUDE landed_at), '[^[:space:]]')
                THEN trim(COLUMNS(* EXCLUDE landed_at), ' ') END AS '\0',
           landed_at
    FROM log_data
),
whole AS (
    SELECT *,
           TRY_CAST(regexp_extract(COLUMNS('^(iteminsession|registration|sessionid|ts|userid)$'),
                                   '^[[:space:]]*([+-]?\d+)(\.\d*)?[[:space:]]*$', 1)
                    AS BIGINT) AS 'whole_\1'
    FROM cleaned
)
SELECT artist, auth, firstname AS first_name, gender,
       TRY_CAST(whole_iteminsession AS INTEGER) AS item_in_session,
       lastname AS last_name, TRY_CAST(length AS DOUBLE) AS length, level, location, method, page,
       CASE WHEN whole_registration // 1000 BETWEEN -62135596800 AND 253402300799
            THEN make_timestamp(whole_registration // 1000 * 1000000) END AS registration,
       whole_sessionid AS session_id, song, status,
       CASE WHEN whole_ts // 1000 BETWEEN -62135596800 AND 253402300799
            THEN make_timestamp(whole_ts // 1000 * 1000000) END AS ts,
       useragent AS user_agent, whole_userid AS user_id, landed_at
FROM whole
