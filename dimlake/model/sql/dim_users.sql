SELECT * EXCLUDE last_seen FROM latest_profiles
