SELECT *, upper(replace(artist_name, 'ß', 'SS')) AS artist_key,
       upper(replace(title, 'ß', 'SS')) AS title_key
FROM landed_songs
