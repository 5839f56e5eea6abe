"""Entry points that train and apply the models on a feed archive; see :mod:`dimlake.archive`."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from dimlake.archive import Archive
from dimlake.learning import artists, forecast, lapse, matcher, segments
from dimlake.operators.selection import drop_null_keys
from dimlake.workspace import materialize

CUTOFF = date(2025, 2, 1)


def artist_communities(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Detect communities of co-listened artists, a proxy for the genres the catalog lacks."""
    archive = Archive(spark, archive_dir)
    return artists.artist_communities(_load_artist_plays(archive), archive.artists)


def recommend_artists(
    spark: SparkSession, archive_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Recommend ten previously unplayed artists to each listener."""
    return artists.recommend_artists(
        _load_artist_plays(Archive(spark, archive_dir)), cutoff
    )


def predict_lapsed_users(
    spark: SparkSession, archive_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Predict each recent listener's risk of churn, defined as no plays in the next four weeks."""
    return lapse.predict_lapsed_users(Archive(spark, archive_dir).events, cutoff)


def listener_segments(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Cluster listeners into four segments by the time of day they listen."""
    return segments.segment_listeners(Archive(spark, archive_dir).events)


def learned_song_matcher(
    spark: SparkSession, archive_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Predict the match probability of each candidate not labeled before ``cutoff``."""
    archive = Archive(spark, archive_dir)
    return matcher.learned_song_matcher(archive.reviews, archive.catalog, cutoff)


def forecast_hourly_plays(
    spark: SparkSession, archive_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Forecast hourly plays per listener region for the next four weeks."""
    return forecast.forecast_hourly_plays(Archive(spark, archive_dir).events, cutoff)


def _load_artist_plays(archive: Archive) -> DataFrame:
    """Materialize the fact columns the artist models reuse, so song matching runs only once."""
    facts = drop_null_keys(archive.facts, "artist_id")
    return materialize(facts.select("start_time", "user_id", "session_id", "artist_id"))
