"""The staged feeds and the star schema, built from a feed archive; see :mod:`dimlake.archive`."""

from pyspark.sql import DataFrame, SparkSession

from dimlake.archive import Archive
from dimlake.model import facts, history, plays


def stage_events(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return all log records with columns cleaned, cast and renamed."""
    return Archive(spark, archive_dir).events.drop("landed_at")


def stage_songs(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return all catalog records with columns cleaned and cast."""
    return Archive(spark, archive_dir).catalog.drop("landed_at")


def filter_plays(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return the staged events that are plays."""
    return plays.filter_plays(stage_events(spark, archive_dir))


def catalog_lookup(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return each play as logged, joined to the ids of every matching catalog record."""
    archive = Archive(spark, archive_dir)
    return plays.match_plays(archive.events, archive.catalog).select(
        "ts", "session_id", "artist", "song", "song_id", "artist_id", "matched"
    )


def dim_songs(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Build the song dimension."""
    return Archive(spark, archive_dir).songs


def dim_artists(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Build the artist dimension."""
    return Archive(spark, archive_dir).artists


def dim_users(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Build the user dimension."""
    return Archive(spark, archive_dir).users


def dim_time(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Build the time dimension."""
    return Archive(spark, archive_dir).times


def fact_songplays(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Build the fact table with unique but non-consecutive play ids."""
    archive = Archive(spark, archive_dir)
    return facts.fact_songplays(archive.events, archive.catalog)


def repeatable_play_ids(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Build the fact table with deterministic play ids 1 to N in time order."""
    archive = Archive(spark, archive_dir)
    return facts.fact_songplays(archive.events, archive.catalog, repeatable_ids=True)


def user_level_history(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Build the SCD type 2 history of each user's subscription level."""
    return history.user_level_history(Archive(spark, archive_dir).events)
