"""Catalog matching jobs that run on a feed archive; see :mod:`dimlake.archive`."""

from pyspark.sql import DataFrame, SparkSession

from dimlake.archive import Archive
from dimlake.matching import best_match, coverage, identities


def catalog_match_conflicts(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Report duplicate (artist, title) pairs in the catalog, which inflate the fact table."""
    archive = Archive(spark, archive_dir)
    return coverage.catalog_match_conflicts(archive.events, archive.catalog)


def missing_catalog_songs(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Report played songs that are missing from the catalog."""
    archive = Archive(spark, archive_dir)
    return coverage.missing_catalog_songs(archive.events, archive.catalog)


def fuzzy_match_songs(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Fuzzy match the titles of unmatched plays to catalog titles."""
    archive = Archive(spark, archive_dir)
    return coverage.fuzzy_match_songs(archive.events, archive.catalog)


def best_match_songplays(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return exactly one fact row per play, using the matching catalog song closest in duration."""
    archive = Archive(spark, archive_dir)
    return best_match.best_match_songplays(archive.events, archive.catalog)


def artist_identity_groups(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Group artist ids that are linked by shared names."""
    return identities.artist_identity_groups(Archive(spark, archive_dir).catalog)
