WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY cohort_week) AS cohort_size
    FROM (SELECT user_id, date_trunc('week', min(registration))::DATE AS cohort_week
          FROM stage_events WHERE user_id IS NOT NULL AND registration IS NOT NULL GROUP BY 1)
)
SELECT cohort_week, ((date_trunc('week', ts)::DATE - cohort_week) // 7)::INTEGER AS week_offset,
       cohort_size, count(DISTINCT user_id) AS n_active, n_active / cohort_size AS retention
FROM members
JOIN plays USING (user_id)
WHERE ts >= cohort_week
GROUP BY 1, 2, 3
