"""Incremental maintenance jobs that sync a lake with its feeds between full refreshes.

Each job depends only on an input root and the stored lake, so jobs can run in any order, but not
concurrently. The lake tracks loaded files, so none is loaded twice and failed jobs can be rerun.
"""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame

from dimlake.model.dimensions import dim_artists, dim_songs
from dimlake.model.tables import (
    CATALOG_RECORDS,
    DIM_ARTISTS,
    DIM_SONGS,
    DIM_USERS,
    FACT_SONGPLAYS,
)
from dimlake.model.wide import WIDE_PLAYS
from dimlake.operators.joins import lookup_join, anti_join_keys
from dimlake.plans import incremental
from dimlake.plans.erasure import get_closed_accounts, erase_users
from dimlake.plans.fact_store import FactStore
from dimlake.plans.merges import CURRENT_USERS
from dimlake.plans.rematch import rematch_plays
from dimlake.sources.buckets import bucketed
from dimlake.sources.feeds import LOG_FEED, SONG_FEED
from dimlake.sources.json_lines import stage_feed, stage_files
from dimlake.sources.lake import Lake
from dimlake.sources.layout import Table
from dimlake.streaming.attribution import AdvertUpgrades
from dimlake.streaming.dedupe import DISTINCT_PLAYS, TOO_LATE_PLAYS
from dimlake.streaming.sources import stream_log_files
from dimlake.streaming.spells import LISTENING_SPELLS
from dimlake.streaming.star import LIVE_USERS, LogToLake
from dimlake.streaming.tallies import HourlyPlays
from dimlake.workspace import Scratch, run_concurrently

# All job output tables that have a ``user_id`` column.
USER_TABLES = (
    DIM_USERS,
    FACT_SONGPLAYS,
    WIDE_PLAYS,
    bucketed(CURRENT_USERS),
    bucketed(LIVE_USERS),
    DISTINCT_PLAYS,
    TOO_LATE_PLAYS,
    LISTENING_SPELLS,
    HourlyPlays.tallies,
    AdvertUpgrades.tallies,
    AdvertUpgrades.result,
)


def ingest_new_files(
    lake: Lake, input_root: str, files_per_batch: int | None = None
) -> None:
    """Stream new log files into the fact, user and time tables, stopping once caught up."""
    loaded_files_df = FactStore(lake).loaded_files()
    events_df = stream_log_files(
        lake.spark, input_root, files_per_batch, known=loaded_files_df
    )
    LogToLake(lake).catch_up(events_df)


def load_delivery(
    lake: Lake, input_root: str, delivery_id: int, files: Sequence[str] = ()
) -> bool:
    """Load a numbered delivery into the fact, user and time tables; return False if already loaded.

    Args:
        files: Paths or glob patterns of the delivery. Defaults to all log files not yet loaded.
    """
    loaded_files_df = FactStore(lake).loaded_files()
    events_df = stage_files(
        lake.spark, input_root, LOG_FEED, files, known=loaded_files_df
    )
    return incremental.load_delivery(
        lake, events_df, lake.read(CATALOG_RECORDS), delivery_id
    )


def load_late_catalog(lake: Lake, input_root: str) -> list[str]:
    """Load late-arriving catalog files into the song and artist dimensions, and rematch plays.

    The catalog records are written last, because that marks their files as loaded. Returns the
    months in which plays were rematched.
    """
    lake.recover(CATALOG_RECORDS)
    catalog_df = lake.read(CATALOG_RECORDS)
    with Scratch(lake.spark) as scratch:
        loaded_files_df = scratch.materialize(catalog_df.select("file_path").distinct())
        staged_df = stage_files(
            lake.spark, input_root, SONG_FEED, known=loaded_files_df
        ).select(catalog_df.columns)
        late_df = scratch.materialize(
            lookup_join(staged_df, loaded_files_df, ["file_path"], "anti")
        )
        if late_df.isEmpty():
            return []
        artists_df = dim_artists(catalog_df.unionByName(late_df))
        rematched_months, _, _ = run_concurrently(
            lake.spark,
            lambda: rematch_plays(lake, late_df),
            lambda: _add_songs(lake, late_df, catalog_df, scratch),
            lambda: lake.replace_partitions(DIM_ARTISTS, [""], artists_df),
        )
        lake.write(CATALOG_RECORDS, late_df, "append", arranged=True)
    return rematched_months


def backfill_month(
    lake: Lake,
    input_root: str,
    year: int,
    month: int,
    *,
    also: Sequence[str] = (),
    allow_fewer: bool = False,
) -> None:
    """Recompute one month of facts from both feeds; see :func:`incremental.backfill_month`.

    Log files that have not been loaded yet are skipped. Otherwise, their plays for this month
    would be duplicated when a later job loads them.

    Args:
        also: Paths or glob patterns of previously loaded log files outside the input root.
    """
    files = [f"{input_root}/{LOG_FEED.pattern}", *also]
    events_df = stage_files(lake.spark, input_root, LOG_FEED, files)
    loaded_events_df = lookup_join(
        events_df, FactStore(lake).loaded_files(), ["file_path"], "semi"
    )
    with Scratch(lake.spark) as scratch:
        month_events_df = incremental.filter_events_by_month(
            loaded_events_df, year, month
        )
        events_df, catalog_df = run_concurrently(
            lake.spark,
            lambda: scratch.materialize(
                month_events_df.select(*incremental.STAR_COLUMNS)
            ),
            lambda: scratch.materialize(stage_feed(lake.spark, input_root, SONG_FEED)),
        )
        incremental.backfill_month(
            lake, events_df, catalog_df, year, month, allow_fewer=allow_fewer
        )


def erase_closed_accounts(lake: Lake, input_root: str) -> dict[str, dict[str, int]]:
    """Delete users with closed accounts from every lake table that has a ``user_id`` column."""
    closed_accounts_df = get_closed_accounts(
        stage_feed(lake.spark, input_root, LOG_FEED)
    )
    existing_tables = [
        table for table in USER_TABLES if lake.files.exists(lake.path(table))
    ]
    return erase_users(lake, closed_accounts_df, existing_tables)


def _add_songs(
    lake: Lake, records_df: DataFrame, known: DataFrame, scratch: Scratch
) -> None:
    """Append the songs in ``records_df`` that are missing from the song dimension.

    Existing songs are derived from the ``known`` catalog records to avoid opening a file per
    artist. If a job failed between appending songs and writing their catalog records, the two are
    out of sync and the dimension is read instead.
    """
    table = _resolve_song_table(lake)
    lake.recover(table)
    in_sync = len(lake.changes(table)) == len(lake.changes(CATALOG_RECORDS))
    existing_songs_df = dim_songs(known) if in_sync else lake.read(table)
    new_songs_df = scratch.materialize(
        anti_join_keys(dim_songs(records_df), existing_songs_df)
    )
    lake.write(table, new_songs_df, "append")


def _resolve_song_table(lake: Lake) -> Table:
    """Return ``DIM_SONGS``, partitioned by year only if its stored data has no artist partitions."""
    by_year = replace(DIM_SONGS, partition_by=("year",))
    file_names = (
        name
        for year in lake.partitions(by_year)
        for name in lake.data_files(by_year, year)
    )
    return DIM_SONGS if "=" in next(file_names, "=") else by_year
