SELECT DISTINCT ts AS start_time, * EXCLUDE (ts, page) FROM calendar_parts WHERE page = 'NextSong'
