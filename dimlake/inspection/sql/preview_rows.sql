SELECT song_key::INTEGER AS position, * EXCLUDE song_key FROM surrogate_key WHERE song_key <= 20
