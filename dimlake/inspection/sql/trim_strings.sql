SELECT trim(COLUMNS(* EXCLUDE landed_at), ' ') AS '\0', landed_at FROM log_records
