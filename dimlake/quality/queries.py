"""Data quality queries over a feed archive; see :mod:`dimlake.archive`."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from dimlake.archive import Archive
from dimlake.model.facts import with_play_ids
from dimlake.model.tables import FACT_SONGPLAYS
from dimlake.operators.selection import union_all
from dimlake.quality import deliveries, drift, keys
from dimlake.quality.profile import field_profile
from dimlake.quality.quarantine import quarantine
from dimlake.sources.feeds import FEEDS
from dimlake.workspace import new_output_path


def duplicate_keys(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Find duplicate keys in each of the five star-schema tables."""
    archive = Archive(spark, archive_dir)
    tables = {**archive.dimensions, FACT_SONGPLAYS: with_play_ids(archive.facts)}
    return keys.duplicate_key_report(tables)


def matched_plays(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return the fact rows that matched a catalog song."""
    return with_play_ids(keys.matched_plays(Archive(spark, archive_dir).facts))


def star_integrity_check(
    spark: SparkSession, archive_dir: str, refreshed_on: date = date(2025, 2, 1)
) -> DataFrame:
    """Check referential integrity of current facts against dimensions as of ``refreshed_on``."""
    snapshot = Archive(spark, archive_dir, before=refreshed_on)
    return keys.foreign_key_report(
        Archive(spark, archive_dir).facts, snapshot.dimensions
    )


def quarantine_bad_lines(
    spark: SparkSession, archive_dir: str, output_root: str | None = None
) -> DataFrame:
    """Write both feeds' accepted and rejected lines separately, and return the rejected lines."""
    archive = Archive(spark, archive_dir)
    lines_by_feed = {feed: archive.lines(feed) for feed in FEEDS}
    return quarantine(lines_by_feed, output_root or new_output_path(spark, "validated"))


def feed_field_profile(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Profile each raw field of both feeds for missing, blank, padded and unparseable values."""
    archive = Archive(spark, archive_dir)
    return union_all(field_profile(archive.records(feed), feed) for feed in FEEDS)


def play_reconciliation(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Reconcile the counts of delivered log rows for each landing date."""
    archive = Archive(spark, archive_dir)
    return deliveries.play_reconciliation(archive.events, archive.catalog)


def dedupe_events(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Deduplicate events and count the occurrences of each."""
    return deliveries.dedupe_events(Archive(spark, archive_dir).events)


def late_arrival_report(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Report arrival delays for each event date."""
    return deliveries.late_arrival_report(Archive(spark, archive_dir).events)


def session_sequence_gaps(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Detect missing events from gaps in each session's sequence numbers."""
    return deliveries.session_sequence_gaps(Archive(spark, archive_dir).events)


def feed_schema_drift(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Detect unknown, incorrectly cased and nested fields in the files of both feeds."""
    archive = Archive(spark, archive_dir)
    return union_all(drift.schema_drift(archive.lines(feed), feed) for feed in FEEDS)


def daily_volume_anomalies(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Compare daily event volume with its day-of-week baseline to detect outages and spikes."""
    return drift.volume_anomalies(Archive(spark, archive_dir).events)


def dimension_changes(
    spark: SparkSession, archive_dir: str, refreshed_on: date = date(2025, 2, 1)
) -> DataFrame:
    """Report the changes a refresh today would make to the dimensions built on ``refreshed_on``."""
    snapshot = Archive(spark, archive_dir, before=refreshed_on)
    return drift.table_changes(
        snapshot.dimensions, Archive(spark, archive_dir).dimensions
    )
