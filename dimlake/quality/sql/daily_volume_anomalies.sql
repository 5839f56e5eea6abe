WITH days AS (
    SELECT ts::DATE AS day, count(*) AS n, lead(day) OVER (ORDER BY day) - day - 1 AS gap
    FROM stage_events WHERE ts IS NOT NULL GROUP BY 1
),
calendar AS (
    SELECT day + unnest(generate_series(0, if(gap <= 366, gap, 0)))::INTEGER AS event_date FROM days
),
compared AS (
    SELECT event_date, coalesce(min(n) FILTER (day = event_date), 0) AS n_events,
           median(n) AS usual_events, count(*) FILTER (day <> event_date) AS peers
    FROM calendar
    LEFT JOIN days ON dayofweek(day) = dayofweek(event_date) AND abs(day - event_date) <= 28
    GROUP BY 1
)
SELECT * EXCLUDE peers,
       CASE WHEN peers < 2 THEN NULL
            WHEN n_events * 1.5 < usual_events THEN 'drop'
            WHEN n_events > usual_events * 1.5 THEN 'spike' END AS finding
FROM compared
