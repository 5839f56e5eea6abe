"""Schemas, keys and partitioning of the five star-schema tables."""

from dimlake.sources.layout import Table

DIM_SONGS = Table(
    "dim_songs",
    "song_id string, title string, artist_id string, artist_name string, year smallint, "
    "duration double",
    key=("song_id",),
    partition_by=("year", "artist_name"),
)

DIM_ARTISTS = Table(
    "dim_artists",
    "artist_id string, artist_name string, location string, latitude double, longitude double",
    key=("artist_id",),
)

DIM_USERS = Table(
    "dim_users",
    "user_id bigint, first_name string, last_name string, gender string, level string",
    key=("user_id",),
)

DIM_TIME = Table(
    "dim_time",
    "start_time timestamp_ntz, hour int, day int, weekday int, week int, month int, year int",
    key=("start_time",),
    partition_by=("year", "month"),
)

FACT_SONGPLAYS = Table(
    "fact_songplays",
    "songplay_id bigint, start_time timestamp_ntz, year int, month int, user_id bigint, "
    "level string, song_id string, artist_id string, session_id bigint, location string, "
    "user_agent string",
    key=("songplay_id",),
    partition_by=("year", "month"),
)

# Two tables are stored with extra columns to support incremental updates.
USERS_WITH_LAST_SEEN = DIM_USERS.extended("last_seen timestamp_ntz")
REPAIRABLE_FACTS = FACT_SONGPLAYS.extended(
    "matched_in string, artist_key string, title_key string"
)

# The staged catalog, used to match plays in later loads.
CATALOG_RECORDS = Table(
    "catalog_records",
    "song_id string, title string, year smallint, duration double, artist_id string, "
    "artist_name string, artist_location string, artist_latitude double, artist_longitude double, "
    "file_path string",
    key=("song_id",),
)

DIMENSIONS = (DIM_SONGS, DIM_ARTISTS, DIM_USERS, DIM_TIME)
STAR_TABLES = (*DIMENSIONS, FACT_SONGPLAYS)


def month_partition_path(year: int, month: int) -> str:
    """Return the relative path of a month partition in the fact table or time dimension."""
    return f"year={year}/month={month}"
