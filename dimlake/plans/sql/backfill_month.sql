SELECT start_time::DATE AS play_date, count(*) FILTER (landed_at < '2025-01-01') AS n_before,
       count(*) AS n_after
FROM landed_facts
WHERE landed_at < '2025-01-01' OR (year = 2024 AND month = 12)
GROUP BY 1
