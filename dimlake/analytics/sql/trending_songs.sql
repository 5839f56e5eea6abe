WITH compared AS (
    SELECT d.play_date, d.song_id, d.n_plays, coalesce(sum(p.n_plays), 0)::BIGINT AS prior_plays
    FROM daily_song_plays AS d
    LEFT JOIN daily_song_plays AS p
        ON p.song_id = d.song_id AND p.play_date BETWEEN d.play_date - 7 AND d.play_date - 1
    GROUP BY ALL
)
SELECT play_date,
       (row_number() OVER (PARTITION BY play_date
                           ORDER BY 7 * n_plays - prior_plays DESC, song_id))::INTEGER AS position,
       song_id, n_plays, prior_plays, n_plays - prior_plays / 7 AS gain
FROM compared
WHERE gain > 0
QUALIFY position <= 20
