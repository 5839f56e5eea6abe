"""Entry points that run the listening reports on a feed archive; see :mod:`dimlake.archive`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimlake.analytics import charts, estimates, listeners, subscribers, usage
from dimlake.analytics.measures import n_plays
from dimlake.archive import Archive
from dimlake.plans.fact_store import FactStore
from dimlake.sources.lake import get_or_create_lake
from dimlake.workspace import materialize


def weekly_song_chart(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return the weekly top 100 songs with their position in the previous week."""
    archive = Archive(spark, archive_dir)
    return charts.weekly_song_chart(archive.facts, archive.songs)


def trending_songs(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return the top 20 trending songs per day."""
    return charts.trending_songs(Archive(spark, archive_dir).facts)


def monthly_artist_shares(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Compute each artist's share of monthly plays."""
    archive = Archive(spark, archive_dir)
    return charts.monthly_artist_shares(archive.facts, archive.artists)


def top_artists_by_location(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return the five most played artists per listener location."""
    archive = Archive(spark, archive_dir)
    return charts.top_artists_by_location(archive.facts, archive.artists)


def catalog_reach_by_decade(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Report how much of the catalog is played, by release decade."""
    archive = Archive(spark, archive_dir)
    return charts.catalog_reach_by_decade(archive.facts, archive.songs)


def plays_by_weekday_hour(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Count plays by weekday and hour."""
    return usage.plays_by_weekday_hour(Archive(spark, archive_dir).facts)


def plays_cube(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Count plays by month, level and gender, with all subtotals."""
    archive = Archive(spark, archive_dir)
    return usage.plays_cube(archive.facts, materialize(archive.users))


def plays_by_device(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Count monthly plays by app and device type."""
    return usage.plays_by_device(Archive(spark, archive_dir).facts)


def peak_concurrent_plays(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Compute the peak number of concurrent plays per hour."""
    return usage.peak_concurrent_plays(Archive(spark, archive_dir).events)


def user_listening_profile(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return one summary row per listener."""
    return listeners.user_listening_profile(Archive(spark, archive_dir).facts)


def rolling_active_users(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Count exact daily, 7-day and 28-day active listeners."""
    return listeners.rolling_active_users(Archive(spark, archive_dir).events)


def retention_cohorts(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Compute weekly listener retention by registration week."""
    return listeners.retention_cohorts(Archive(spark, archive_dir).events)


def upgrade_funnel(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Compute the ordered free-to-paid conversion funnel."""
    return listeners.upgrade_funnel(Archive(spark, archive_dir).events)


def subscriber_movements(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Count daily free and paid users, paid sign-ups, upgrades, downgrades and paid closures."""
    return subscribers.subscriber_movements(Archive(spark, archive_dir).events)


def listening_streaks(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return each listener's longest streak of consecutive listening days and longest gap."""
    return listeners.listening_streaks(Archive(spark, archive_dir).events)


def approx_artist_listeners(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Estimate monthly distinct listeners per artist."""
    return estimates.approx_artist_listeners(Archive(spark, archive_dir).facts)


def approx_active_users(
    spark: SparkSession, archive_dir: str, output_root: str | None = None
) -> DataFrame:
    """Write daily listener sketches, then estimate active users for all periods from them."""
    lake = get_or_create_lake(spark, output_root)
    sketches = estimates.build_daily_listener_sketches(
        Archive(spark, archive_dir).events
    )
    lake.write(estimates.DAILY_LISTENERS, sketches, files=1)
    return estimates.approx_active_users(lake.read(estimates.DAILY_LISTENERS))


def approx_session_quantiles(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Estimate session duration quantiles per month."""
    return estimates.approx_session_quantiles(Archive(spark, archive_dir).events)


def approx_hot_songs(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Find the most frequently played artist and title pairs (heavy hitters)."""
    return estimates.approx_hot_songs(Archive(spark, archive_dir).events)


def sample_listeners(
    spark: SparkSession, archive_dir: str, output_root: str | None = None
) -> DataFrame:
    """Write a fact table for a 10% sample of listeners and return a summary row for each."""
    store = FactStore(get_or_create_lake(spark, output_root))
    store.overwrite(estimates.sample_listeners(Archive(spark, archive_dir).facts))
    return (
        store.read()
        .groupBy("user_id")
        .agg(
            n_plays(),
            F.min("start_time").alias("first_play"),
            F.max("start_time").alias("last_play"),
        )
    )
