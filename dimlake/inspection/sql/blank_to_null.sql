SELECT CASE WHEN regexp_matches(COLUMNS(* EXCLUDE landed_at), '[^[:space:]]')
            THEN COLUMNS(* EXCLUDE landed_at) END AS '\0',
       landed_at
FROM log_records
