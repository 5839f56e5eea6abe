SELECT * FROM keyed_events WHERE page = 'NextSong' AND ts IS NOT NULL
