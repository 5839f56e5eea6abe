WITH declared(feed, names) AS (
    VALUES ('log', ['artist', 'auth', 'firstName', 'gender', 'itemInSession', 'lastName', 'length',
                    'level', 'location', 'method', 'page', 'registration', 'sessionId', 'song',
                    'status', 'ts', 'userAgent', 'userId']),
           ('song', ['num_songs', 'artist_id', 'artist_latitude', 'artist_longitude',
                     'artist_location', 'artist_name', 'song_id', 'title', 'duration', 'year'])
),
judged AS (
    SELECT feed, file_path, field,
           CASE WHEN lower(field) NOT IN [lower(name) FOR name IN names] THEN 'unknown'
                WHEN field NOT IN names THEN 'wrong_case'
                WHEN json_type(record -> field) IN ('OBJECT', 'ARRAY') THEN 'nested' END AS finding
    FROM (SELECT *, unnest(json_keys(record)) AS field FROM feed_lines WHERE in_pattern)
    JOIN declared USING (feed)
)
SELECT feed, field, finding, count(*) AS n_records, count(DISTINCT file_path) AS n_files,
       min(file_path) AS first_file
FROM judged
WHERE finding IS NOT NULL
GROUP BY ALL
