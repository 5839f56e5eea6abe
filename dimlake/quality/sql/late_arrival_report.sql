WITH days AS (
    SELECT ts::DATE AS event_date, count(*) AS n_events,
           list_sort(list(epoch(date_trunc('second', landed_at) - ts)::BIGINT)) AS delays
    FROM landed_events
    WHERE ts IS NOT NULL
    GROUP BY 1
)
SELECT event_date, n_events, len([d FOR d IN delays IF d > 86400]) AS n_late,
       delays[(n_events + 1) // 2] AS median_delay,
       delays[(99 * n_events + 99) // 100] AS p99_delay, delays[-1] AS max_delay
FROM days
