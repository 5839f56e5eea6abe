-- DuckDB upper-cases letter by letter, so the sharp s is expanded by hand.
SELECT *, upper(replace(artist, 'ß', 'SS')) AS artist_key,
       upper(replace(song, 'ß', 'SS')) AS title_key
FROM landed_events
