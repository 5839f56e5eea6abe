WITH RECURSIVE nodes AS (
    SELECT artist_key, title_key, NOT bool_or(leads_on) AS dead_end, count(*) OVER () AS n
    FROM (SELECT from_artist_key AS artist_key, from_title_key AS title_key, true AS leads_on
          FROM song_transitions
          UNION ALL
          SELECT to_artist_key, to_title_key, false FROM song_transitions)
    GROUP BY 1, 2
),
scores(iteration, artist_key, title_key, dead_end, n, score) AS (
    SELECT 0, *, 1 / n FROM nodes
    UNION ALL
    SELECT s.iteration + 1, s.artist_key, s.title_key, s.dead_end, s.n,
           0.15::DOUBLE / s.n + 0.85::DOUBLE * (
               coalesce(inflow, 0) + sum(CASE WHEN dead_end THEN score ELSE 0 END) OVER () / s.n)
    FROM scores AS s
    LEFT JOIN (SELECT to_artist_key, to_title_key, sum(score * probability) AS inflow
               FROM song_transitions
               JOIN scores ON artist_key = from_artist_key AND title_key = from_title_key
               GROUP BY 1, 2)
        ON s.artist_key = to_artist_key AND s.title_key = to_title_key
    WHERE s.iteration < 10
)
SELECT artist_key, title_key, score FROM scores WHERE iteration = 10
