"""Exports and maintenance jobs, run over the deliveries of a feed archive.

Each function builds a lake in a new directory under ``spark.checkpoint.dir``, runs one job on it
and reads back the result. Use them to preview a job before running it on a production lake.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimlake.analytics.usage import plays_by_day_and_level
from dimlake.archive import Archive
from dimlake.functions.times import day_of
from dimlake.model.facts import build_fact_rows, build_repairable_facts
from dimlake.model.plays import MATCH_KEY
from dimlake.model.tables import (
    DIM_ARTISTS,
    DIM_TIME,
    DIM_USERS,
    FACT_SONGPLAYS,
    REPAIRABLE_FACTS,
)
from dimlake.model.wide import WIDE_PLAYS, wide_plays
from dimlake.plans import incremental
from dimlake.plans.erasure import get_closed_accounts, erase_users
from dimlake.plans.fact_store import FactStore
from dimlake.plans.merges import CURRENT_SONGS, CURRENT_USERS, merge_songs, upsert_users
from dimlake.plans.rematch import rematch_plays
from dimlake.quality.inventory import rows_by_month
from dimlake.sources.buckets import BucketStore
from dimlake.sources.lake import get_or_create_lake
from dimlake.workspace import materialize, run_concurrently

DELIVERY_CUTS = (date(2025, 1, 1), date(2025, 2, 1))


def export_time_dimension(
    spark: SparkSession, archive_dir: str, output_root: str | None = None
) -> DataFrame:
    """Write the time dimension partitioned by year and month, and read it back."""
    lake = get_or_create_lake(spark, output_root)
    lake.write(DIM_TIME, Archive(spark, archive_dir).times)
    return lake.read(DIM_TIME)


def export_artist_dimension(
    spark: SparkSession, archive_dir: str, output_root: str | None = None
) -> DataFrame:
    """Write the artist dimension unpartitioned, in a single file if it fits, and read it back."""
    lake = get_or_create_lake(spark, output_root)
    lake.write(DIM_ARTISTS, materialize(Archive(spark, archive_dir).artists))
    return lake.read(DIM_ARTISTS)


def export_wide_plays(
    spark: SparkSession, archive_dir: str, output_root: str | None = None
) -> DataFrame:
    """Write plays denormalized with song, artist, user and time attributes, and read them back."""
    archive = Archive(spark, archive_dir)
    store = FactStore(get_or_create_lake(spark, output_root), WIDE_PLAYS)
    store.overwrite(
        wide_plays(archive.facts, archive.songs, archive.artists, archive.users)
    )
    return store.read()


def recent_plays_read(
    spark: SparkSession,
    archive_dir: str,
    start: date = date(2024, 12, 24),
    end: date = date(2025, 1, 8),
) -> DataFrame:
    """Count daily plays by level in a date range, reading only the relevant month partitions."""
    store = FactStore(get_or_create_lake(spark))
    store.overwrite(Archive(spark, archive_dir).facts)
    return plays_by_day_and_level(store.read_period(start, end))


def upsert_dim_users(
    spark: SparkSession, archive_dir: str, cutoff_dates: Sequence[date] = DELIVERY_CUTS
) -> DataFrame:
    """Upsert each log delivery in turn and return one row per user."""
    lake = get_or_create_lake(spark)
    for delivery in Archive(spark, archive_dir).deliveries(cutoff_dates):
        upsert_users(lake, delivery.events)
    return BucketStore(lake, CURRENT_USERS).read().drop("last_item")


def merge_catalog_deliveries(
    spark: SparkSession, archive_dir: str, cutoff_dates: Sequence[date] = DELIVERY_CUTS
) -> DataFrame:
    """Merge each catalog delivery in turn and return one row per song."""
    lake = get_or_create_lake(spark)
    for delivery in Archive(spark, archive_dir).deliveries(cutoff_dates):
        merge_songs(lake, delivery.catalog)
    return BucketStore(lake, CURRENT_SONGS).read()


def rematch_late_catalog(
    spark: SparkSession, archive_dir: str, cutoff_date: date = date(2025, 1, 1)
) -> DataFrame:
    """Build facts from the catalog before ``cutoff_date``, then rematch against later records."""
    lake = get_or_create_lake(spark)
    initial_catalog = Archive(spark, archive_dir, before=cutoff_date).catalog
    facts = build_repairable_facts(Archive(spark, archive_dir).events, initial_catalog)
    FactStore(lake, REPAIRABLE_FACTS).overwrite(facts)
    rematch_plays(lake, Archive(spark, archive_dir, since=cutoff_date).catalog)
    return lake.read(REPAIRABLE_FACTS).drop(*MATCH_KEY)


def backfill_month(
    spark: SparkSession,
    archive_dir: str,
    year: int = 2024,
    month: int = 12,
    cutoff_date: date = date(2025, 1, 1),
) -> DataFrame:
    """Build facts as of ``cutoff_date``; return daily counts before and after a month's backfill."""
    archive = Archive(spark, archive_dir)
    store = FactStore(get_or_create_lake(spark))
    initial_events = Archive(spark, archive_dir, before=cutoff_date).events
    store.overwrite(build_fact_rows(initial_events, archive.catalog))

    def count_by_day(count_col: str) -> DataFrame:
        day = day_of(F.col("start_time")).alias("play_date")
        return store.read().groupBy(day).agg(F.count("*").alias(count_col))

    before = materialize(count_by_day("n_before"))
    incremental.backfill_month(store.lake, archive.events, archive.catalog, year, month)
    return before.join(count_by_day("n_after"), "play_date", "full").fillna(0)


def erase_closed_accounts(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Erase closed accounts and count removed and remaining rows for users and each fact month."""
    archive = Archive(spark, archive_dir)
    lake = get_or_create_lake(spark)
    users, facts = archive.users, archive.facts
    run_concurrently(
        spark,
        lambda: lake.write(DIM_USERS, materialize(users)),
        lambda: FactStore(lake).overwrite(facts),
    )

    tables = (DIM_USERS, FACT_SONGPLAYS)
    before = materialize(rows_by_month(lake, tables, keep_empty=True))
    erase_users(lake, get_closed_accounts(archive.events), tables)
    after = rows_by_month(lake, tables).withColumnRenamed("n_rows", "n_left")
    n_remaining = F.coalesce(F.sum("n_left"), F.lit(0))
    return (
        before.unionByName(after, allowMissingColumns=True)
        .groupBy("table_name", "year", "month")
        .agg(
            (F.sum("n_rows") - n_remaining).alias("n_removed"),
            n_remaining.alias("n_left"),
        )
    )
