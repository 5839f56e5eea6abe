"""The star schema: a songplays fact table with song, artist, user and time dimensions."""
