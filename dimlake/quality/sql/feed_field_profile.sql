WITH raw AS (
    SELECT 'log' AS feed, name, text
    FROM log_data UNPIVOT INCLUDE NULLS (text FOR name IN (COLUMNS(* EXCLUDE landed_at)))
    UNION ALL
    SELECT 'song', name, text
    FROM song_data UNPIVOT INCLUDE NULLS (text FOR name IN (COLUMNS(* EXCLUDE landed_at)))
),
staged AS (
    SELECT 'log' AS feed, field, text
    FROM (SELECT COLUMNS(*)::VARCHAR FROM stage_events)
         UNPIVOT INCLUDE NULLS (text FOR field IN (COLUMNS(*)))
    UNION ALL
    SELECT 'song', field, text
    FROM (SELECT COLUMNS(*)::VARCHAR FROM stage_songs)
         UNPIVOT INCLUDE NULLS (text FOR field IN (COLUMNS(*)))
),
raw_counts AS (
    SELECT feed, replace(name, '_', '') AS name, count(*) AS n_rows,
           count(*) - count(text) AS n_missing,
           count(*) FILTER (NOT regexp_matches(text, '[^[:space:]]')) AS n_blank,
           count(*) FILTER (regexp_matches(text, '[^[:space:]]') AND text <> trim(text, ' '))
               AS n_padded
    FROM raw
    GROUP BY ALL
),
staged_counts AS (
    SELECT feed, field, replace(field, '_', '') AS name, count(text) AS n_valid,
           count(DISTINCT text) AS n_distinct
    FROM staged
    GROUP BY ALL
)
SELECT feed, field, n_rows, n_missing, n_blank, n_padded,
       n_rows - n_missing - n_blank - n_valid AS n_unreadable, n_valid, n_distinct
FROM raw_counts
JOIN staged_counts USING (feed, name)
