SELECT ts, page, hour(ts)::INTEGER AS hour, day(ts)::INTEGER AS day,
       (dayofweek(ts) + 1)::INTEGER AS weekday, weekofyear(ts)::INTEGER AS week,
       month(ts)::INTEGER AS month, year(ts)::INTEGER AS year
FROM stage_events
WHERE ts IS NOT NULL
