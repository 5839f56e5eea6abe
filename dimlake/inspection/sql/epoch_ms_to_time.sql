WITH parsed AS (
    SELECT ts, TRY_CAST(regexp_extract(ts, '^[[:space:]]*([+-]?\d+)(\.\d*)?[[:space:]]*$', 1)
                        AS BIGINT) // 1000 AS epoch_second
    FROM log_data
)
SELECT ts,
       CASE WHEN epoch_second BETWEEN -62135596800 AND 253402300799
            THEN make_timestamp(epoch_second * 1000000) END AS event_time,
       strftime(event_time, '%Y-%m-%d %H:%M:%S') AS time_text
FROM parsed
