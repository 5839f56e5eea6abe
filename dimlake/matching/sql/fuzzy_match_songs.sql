-- DuckDB's levenshtein counts bytes, so each pair's letters are first renamed to one-byte ones.
WITH pairs AS (
    SELECT artist_key, m.title_key, song_id, s.title_key AS catalog_title_key, n_plays,
           array_to_string(list_distinct(string_split(m.title_key || s.title_key, '')), '')
               AS letters,
           array_to_string([chr(code::INTEGER) FOR code IN range(1, 128)], '') AS ascii_letters
    FROM missing_catalog_songs AS m
    JOIN keyed_songs AS s USING (artist_key)
    WHERE song_id IS NOT NULL AND abs(length(m.title_key) - length(s.title_key)) <= 2
)
SELECT artist_key, title_key, song_id, catalog_title_key,
       levenshtein(translate(title_key, letters, ascii_letters),
                   translate(catalog_title_key, letters, ascii_letters))::INTEGER AS distance,
       n_plays
FROM pairs
WHERE distance <= 2
QUALIFY row_number() OVER (PARTITION BY artist_key, title_key
                           ORDER BY distance, song_id, catalog_title_key) = 1
