WITH judged AS (
    SELECT *,
           TRY_CAST(regexp_extract(record ->> 'ts',
                                   '^[[:space:]]*([+-]?\d+)(\.\d*)?[[:space:]]*$', 1)
                    AS BIGINT) // 1000 BETWEEN -62135596800 AND 253402300799 AS has_time,
           regexp_matches(record ->> 'song_id', '[^[:space:]]') AS has_id
    FROM feed_lines
    WHERE in_pattern
)
SELECT feed, file_path, line_no,
       CASE WHEN record IS NULL THEN 'malformed'
            WHEN feed = 'log' AND has_time IS NOT TRUE THEN 'no_time'
            WHEN feed = 'song' AND has_id IS NOT TRUE THEN 'no_song_id' END AS reason,
       line_text
FROM judged
WHERE reason IS NOT NULL
