WITH stored_rows AS (
    SELECT 'dim_users' AS table_name, NULL::INTEGER AS year, NULL::INTEGER AS month, user_id
    FROM dim_users
    UNION ALL
    SELECT 'fact_songplays', year, month, user_id FROM fact_songplays
),
closed AS (SELECT DISTINCT user_id AS closed_id FROM stage_events WHERE page = 'CloseAccount')
SELECT table_name, year, month, count(closed_id) AS n_removed,
       count(*) - count(closed_id) AS n_left
FROM stored_rows
LEFT JOIN closed ON user_id = closed_id
GROUP BY ALL
