"""Identify play events and match them to catalog songs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimlake.functions.text import normalize_case
from dimlake.operators.joins import lookup_join
from dimlake.operators.selection import drop_null_keys

# The page value logged when a song starts.
PLAY_PAGE = "NextSong"

# The log has no catalog ids, so the join key is the upper-cased artist name and title.
MATCH_KEY = ("artist_key", "title_key")


def is_play() -> Column:
    """Return a predicate for staged events that are song plays with a non-null timestamp."""
    return (F.col("page") == PLAY_PAGE) & F.col("ts").isNotNull()


def filter_plays(events: DataFrame) -> DataFrame:
    """Filter staged events to plays, keeping duplicate and anonymous ones."""
    return events.filter(is_play())


def with_match_key(
    df: DataFrame, artist_col: str = "artist", title_col: str = "song"
) -> DataFrame:
    """Add the two match key columns, derived from the given artist and title columns."""
    return df.withColumns(
        {
            "artist_key": normalize_case(F.col(artist_col)),
            "title_key": normalize_case(F.col(title_col)),
        }
    )


def keyed_plays(events: DataFrame) -> DataFrame:
    """Return plays that have a non-null artist and title, with their match key."""
    return with_match_key(drop_null_keys(filter_plays(events), "artist", "song"))


def keyed_catalog(catalog: DataFrame) -> DataFrame:
    """Return staged catalog records that have a non-null artist and title, with their match key."""
    return with_match_key(
        drop_null_keys(catalog, "artist_name", "title"), "artist_name", "title"
    )


def match_catalog(
    df: DataFrame, catalog: DataFrame, time: str = "start_time"
) -> DataFrame:
    """Left join the catalog on the match key, adding ``song_id``, ``artist_id`` and ``matched``.

    Each row appears once per matching record, including duplicates and records without ids, or once
    with null ids if unmatched. Plays of a hot key are spread across tasks by ``time``.
    """
    songs = keyed_catalog(catalog).select(
        *MATCH_KEY, "song_id", "artist_id", F.lit(True).alias("matched")
    )
    joined = lookup_join(df, songs, MATCH_KEY, many_matches=True, spread_by=time)
    return joined.withColumn("matched", F.col("matched").isNotNull())


def match_plays(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Left join plays to the staged catalog on artist and title, ignoring case."""
    return match_catalog(with_match_key(filter_plays(events)), catalog, "ts")
