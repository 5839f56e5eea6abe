SELECT * EXCLUDE landed_at, count(*) AS n_copies, min(landed_at) AS first_landed_at
FROM landed_events
GROUP BY ALL
