-- The staged catalog, with the time at which each record landed.
WITH cleaned AS (
    SELECT CASE WHEN regexp_matches(COLUMNS(* EXCLUDE landed_at), '[^[:space:]]')
                THEN trim(COLUMNS(* EXCLUDE landed_at), ' ') END AS '\0',
           landed_at
    FROM song_data
),
whole AS (
    SELECT *,
           regexp_extract(COLUMNS('^(num_songs|year)$'),
                          '^[[:space:]]*([+-]?\d+)(\.\d*)?[[:space:]]*$', 1) AS 'whole_\1'
    FROM cleaned
)
SELECT TRY_CAST(whole_num_songs AS INTEGER) AS num_songs, artist_id,
       TRY_CAST(artist_latitude AS DOUBLE) AS artist_latitude,
       TRY_CAST(artist_longitude AS DOUBLE) AS artist_longitude,
       artist_location, artist_name, song_id, title, TRY_CAST(duration AS DOUBLE) AS duration,
       TRY_CAST(whole_year AS SMALLINT) AS year, landed_at
FROM whole
