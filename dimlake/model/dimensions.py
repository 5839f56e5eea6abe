"""The four dimension tables, each built from one staged feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimlake.functions.numbers import sentinel_to_null
from dimlake.functions.times import calendar_parts
from dimlake.model.plays import filter_plays
from dimlake.operators.selection import (
    distinct_rows,
    latest_per_key,
    drop_null_keys,
    rows_at_group_max,
)

SONG_ATTRIBUTES = ("title", "artist_id", "artist_name", "year", "duration")
USER_PROFILE_COLUMNS = ("first_name", "last_name", "gender", "level")


def filter_songs_with_id(catalog: DataFrame) -> DataFrame:
    """Return catalog records that have a song id, replacing the sentinel year 0 with null."""
    return drop_null_keys(catalog, "song_id").withColumn(
        "year", sentinel_to_null(F.col("year"))
    )


def dim_songs(catalog: DataFrame) -> DataFrame:
    """Return distinct songs, keeping conflicting records of an id for the key check to report."""
    return distinct_rows(filter_songs_with_id(catalog), "song_id", *SONG_ATTRIBUTES)


def dim_artists(catalog: DataFrame) -> DataFrame:
    """Return one row per artist from their latest record, breaking ties by smallest song id."""
    artists = drop_null_keys(catalog, "artist_id").withColumnsRenamed(
        {f"artist_{name}": name for name in ("location", "latitude", "longitude")}
    )
    attributes = ["artist_name", "location", "latitude", "longitude"]
    latest = latest_per_key(
        artists, ["artist_id"], ["year"], ties=["song_id", *attributes]
    )
    return latest.select("artist_id", *attributes)


def latest_profiles(events: DataFrame, time: str = "ts") -> DataFrame:
    """Return each user's distinct profiles at their latest timestamp, including that timestamp."""
    return rows_at_group_max(
        events.select("user_id", *USER_PROFILE_COLUMNS, time), ["user_id"], time
    )


def dim_users(events: DataFrame) -> DataFrame:
    """Return each user's profile as of their latest event on any page, keeping timestamp ties."""
    return latest_profiles(events).drop("ts")


def dim_time(events: DataFrame) -> DataFrame:
    """Return the calendar attributes of each distinct play start time, at one-second grain."""
    start_times = distinct_rows(filter_plays(events), F.col("ts").alias("start_time"))
    return start_times.withColumns(calendar_parts(F.col("start_time")))
