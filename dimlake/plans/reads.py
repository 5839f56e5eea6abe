"""Common joins over the stored tables. Duplicate dimension keys never fan out fact rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimlake.model.tables import (
    DIM_ARTISTS,
    DIM_SONGS,
    DIM_TIME,
    DIM_USERS,
    DIMENSIONS,
    FACT_SONGPLAYS,
)
from dimlake.operators.joins import join_lookups, lookup_join
from dimlake.sources.lake import Lake


def songs_with_artists(lake: Lake) -> DataFrame:
    """Join songs to their current artist attributes, including artists with no songs."""
    songs = lake.read(DIM_SONGS)
    artists = lake.read(DIM_ARTISTS).withColumnRenamed(
        "artist_name", "current_artist_name"
    )
    unmatched_artists = artists.join(
        songs.select("artist_id").distinct(), "artist_id", "anti"
    )
    return (
        lookup_join(songs, artists, ["artist_id"])
        .unionByName(unmatched_artists, allowMissingColumns=True)
        .select(*songs.columns, *artists.drop("artist_id").columns)
    )


def plays_with_calendar(
    lake: Lake, attributes: Sequence[str] = ("hour", "day", "weekday", "week")
) -> DataFrame:
    """Enrich each fact with attributes from the time dimension."""
    facts = lake.read(FACT_SONGPLAYS)
    calendar = lake.read(DIM_TIME).select("start_time", *attributes)
    return lookup_join(facts, calendar, ["start_time"]).select(
        *facts.columns, *attributes
    )


def with_current_level(lake: Lake, facts: DataFrame) -> DataFrame:
    """Add the user's ``current_level`` and their user dimension row count, ``n_user_rows``.

    If a user has multiple rows, the minimum level is used.
    """
    users = (
        lake.read(DIM_USERS)
        .groupBy("user_id")
        .agg(F.count("*").alias("n_user_rows"), F.min("level").alias("current_level"))
    )
    joined = lookup_join(facts, users, ["user_id"]).fillna(0, ["n_user_rows"])
    return joined.select(*facts.columns, "n_user_rows", "current_level")


def plays_with_reference_counts(lake: Lake) -> DataFrame:
    """Return each fact with its number of matching song, artist, user and time dimension rows."""
    facts = lake.read(FACT_SONGPLAYS)
    columns = ["n_song_rows", "n_artist_rows", "n_user_rows", "n_time_rows"]
    counts = [
        lake.read(table).groupBy(*table.key).agg(F.count("*").alias(column))
        for table, column in zip(DIMENSIONS, columns)
    ]
    return (
        join_lookups(facts, counts, stored=True)
        .fillna(0, columns)
        .select(*facts.columns, *columns)
    )
