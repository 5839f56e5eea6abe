WITH occupied AS (
    SELECT unnest(range(ts, ts + to_seconds(ceil(length)::BIGINT), INTERVAL 1 SECOND)) AS moment
    FROM plays
    WHERE length > 0 AND length <= 86400
)
SELECT date_trunc('hour', moment) AS hour_start, max(playing) AS peak_plays,
       first(moment ORDER BY playing DESC, moment) AS peak_at,
       sum(playing)::BIGINT AS play_seconds
FROM (SELECT moment, count(*) AS playing FROM occupied GROUP BY 1)
GROUP BY 1
