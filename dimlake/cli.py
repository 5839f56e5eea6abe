"""The command line: ``python -m dimlake COMMAND ...``, or the same under ``spark-submit``."""

import argparse
import importlib
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from dimlake.analytics import charts, estimates, listeners, sessions, usage
from dimlake.functions.times import time_literal
from dimlake.learning.artists import artist_communities
from dimlake.model.tables import (
    CATALOG_RECORDS,
    DIM_ARTISTS,
    DIM_SONGS,
    DIM_TIME,
    DIM_USERS,
    DIMENSIONS,
    FACT_SONGPLAYS,
    STAR_TABLES,
)
from dimlake.model.wide import WIDE_PLAYS, wide_plays
from dimlake.operators.selection import union_all
from dimlake.plans import refresh, upkeep
from dimlake.plans.compaction import compact
from dimlake.plans.merges import merge_songs, upsert_users
from dimlake.quality.drift import table_changes
from dimlake.quality.inventory import feed_files, lake_summary
from dimlake.quality.quarantine import quarantine
from dimlake.session import SETTINGS
from dimlake.sources.feeds import FEEDS, LOG_FEED, SONG_FEED
from dimlake.sources.json_lines import read_numbered_lines, stage_feed, stage_files
from dimlake.sources.lake import Lake
from dimlake.sources.layout import ROWS_PER_FILE
from dimlake.streaming.attribution import AdvertUpgrades
from dimlake.streaming.dedupe import DISTINCT_PLAYS, DedupePlays
from dimlake.streaming.sources import UNLIMITED_FILE_AGE, stream_log_files
from dimlake.streaming.spells import ListeningSpells
from dimlake.streaming.star import LiveUsers, LogToLake
from dimlake.streaming.tallies import DailyTopSongs, HourlyPlays
from dimlake.workspace import materialize

logger = logging.getLogger(__name__)

QUERY_PACKAGES = (
    "inspection",
    "model",
    "plans",
    "quality",
    "matching",
    "analytics",
    "learning",
)

# Reports that need nothing but the star schema, each with the dimensions it takes after the facts.
LAKE_REPORTS = {
    charts.weekly_song_chart: [DIM_SONGS],
    charts.trending_songs: [],
    charts.monthly_artist_shares: [DIM_ARTISTS],
    charts.top_artists_by_location: [DIM_ARTISTS],
    charts.catalog_reach_by_decade: [DIM_SONGS],
    usage.plays_by_day_and_level: [],
    usage.plays_by_weekday_hour: [],
    usage.plays_cube: [DIM_USERS],
    usage.plays_by_device: [],
    listeners.user_listening_profile: [],
    sessions.artists_heard_together: [],
    estimates.approx_artist_listeners: [],
    artist_communities: [DIM_ARTISTS],
}

CATALOG_STREAMS = {job.name: job for job in (LogToLake, DailyTopSongs)}
EVENT_STREAMS = {
    job.name: job
    for job in (LiveUsers, HourlyPlays, DedupePlays, ListeningSpells, AdvertUpgrades)
}

APPENDED_TABLES = (
    FACT_SONGPLAYS,
    DIM_TIME,
    DISTINCT_PLAYS,
    HourlyPlays.tallies,
    DailyTopSongs.tallies,
    AdvertUpgrades.tallies,
)

Command = Callable[[SparkSession, argparse.Namespace], DataFrame | None]


def discover_archive_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """The functions of all ``queries`` modules, by name."""
    modules = [
        importlib.import_module(f"dimlake.{package}.queries")
        for package in QUERY_PACKAGES
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command, and show or store the table that it returns."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("dimlake").setLevel(logging.INFO)
    settings = {**SETTINGS, **dict(args.conf)}
    spark = SparkSession.builder.appName("dimlake").config(map=settings).getOrCreate()

    result = args.command(spark, args)
    if result is None:
        return
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.rows, truncate=60)


def _refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rebuild the star schema from the JSON feeds."""
    jobs = {"songs": refresh.load_song_feed, "log": refresh.load_log_feed}
    jobs.get(args.only, refresh.refresh_lake)(
        spark,
        args.input,
        args.lake,
        repeatable_ids=args.repeatable_ids,
        keep_blanks=args.keep_blanks,
        rows_per_file=args.rows_per_file,
        songs_table=(
            replace(DIM_SONGS, partition_by=("year",))
            if args.songs_by_year
            else DIM_SONGS
        ),
    )


def _load_delivery(spark: SparkSession, args: argparse.Namespace) -> None:
    """Add log files to the facts, users and time, exactly once."""
    loaded = upkeep.load_delivery(
        Lake(spark, args.lake), args.input, args.number, args.files
    )
    logger.info(
        "delivery %d %s", args.number, "loaded" if loaded else "was loaded before"
    )


def _load_catalog(spark: SparkSession, args: argparse.Namespace) -> None:
    """Add new catalog files to the songs and artists, and rematch the plays that found no song."""
    months = upkeep.load_late_catalog(Lake(spark, args.lake), args.input)
    logger.info("plays were repaired in %d months", len(months))


def _backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    """Recompute one month of the fact table."""
    lake = Lake(spark, args.lake)
    options = {"also": args.also, "allow_fewer": args.allow_fewer}
    upkeep.backfill_month(lake, args.input, args.year, args.month, **options)


def _merge_users(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge log files into current_users, which has one row per user."""
    upsert_users(
        Lake(spark, args.lake), stage_files(spark, args.input, LOG_FEED, args.files)
    )


def _merge_songs(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge catalog files into current_songs, which has one row per song."""
    records = stage_files(spark, args.input, SONG_FEED, args.files)
    merge_songs(
        Lake(spark, args.lake),
        records.withColumn("landed_at", time_literal(args.landed)),
    )


def _export_wide(spark: SparkSession, args: argparse.Namespace) -> None:
    """Flatten the stored star schema into the table wide_plays."""
    lake = Lake(spark, args.lake)
    star = map(lake.read, (FACT_SONGPLAYS, DIM_SONGS, DIM_ARTISTS, DIM_USERS))
    lake.write(WIDE_PLAYS, wide_plays(*star))


def _compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rewrite the small files that loads and streams have left into few."""
    lake = Lake(spark, args.lake)
    for table in filter(lake.exists, APPENDED_TABLES):
        for count in compact(lake, table, args.rows_per_file):
            logger.info("%s: %s", table.name, count)


def _erase_closed(spark: SparkSession, args: argparse.Namespace) -> None:
    """Delete the users who closed their accounts from every table."""
    for table, counts in upkeep.erase_closed_accounts(
        Lake(spark, args.lake), args.input
    ).items():
        logger.info("%s: %d rows deleted", table, sum(counts.values()))


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Keep a table current from arriving log files."""
    lake = Lake(spark, args.lake)
    if args.job == LogToLake.name and lake.exists(CATALOG_RECORDS):
        job = LogToLake(lake)
    elif args.job in CATALOG_STREAMS:
        job = CATALOG_STREAMS[args.job](
            lake, materialize(stage_feed(spark, args.input, SONG_FEED))
        )
    else:
        job = EVENT_STREAMS[args.job](lake)
    events = stream_log_files(
        spark, args.input, args.files_per_batch, max_file_age=args.max_age
    )
    job.start(events, args.every).awaitTermination()


def _quarantine(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Write the feeds' usable records and unusable lines apart, and list the latter."""
    lines = {feed: read_numbered_lines(spark, args.input, feed) for feed in FEEDS}
    return quarantine(lines, args.target)


def _files(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """List the JSON files of both feeds, those that a load would miss first."""
    files = union_all(
        feed_files(spark, args.input, feed, feed.folder) for feed in FEEDS
    )
    return files.orderBy("in_pattern", "file_path")


def _summary(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Count the rows, keys and partitions of the stored star schema."""
    return lake_summary(Lake(spark, args.lake))


def _diff(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Count the dimension keys that were added, removed or changed since an older lake."""
    lakes = Lake(spark, args.older), Lake(spark, args.lake)
    return table_changes(
        *({table: lake.read(table) for table in DIMENSIONS} for lake in lakes)
    )


def _sql(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run SQL over the stored star schema."""
    lake = Lake(spark, args.lake)
    for table in filter(lake.exists, STAR_TABLES):
        lake.read(table).createOrReplaceTempView(table.name)
    return spark.sql(args.statement)


def _report(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a report on the stored star schema."""
    lake = Lake(spark, args.lake)
    report = next(report for report in LAKE_REPORTS if report.__name__ == args.name)
    return report(lake.read(FACT_SONGPLAYS), *map(lake.read, LAKE_REPORTS[report]))


def _query(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run any check, report or model on a Parquet archive of the raw feeds."""
    return discover_archive_queries()[args.name](spark, args.archive)


def _setting(text: str) -> tuple[str, str]:
    key, equals, value = text.partition("=")
    if not equals:
        raise argparse.ArgumentTypeError(f"expected KEY=VALUE, got {text!r}")
    return key, value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="dimlake", description="Build and query a music lake."
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")
    places = {
        "input": "the folder that holds song_data/ and log_data/",
        "lake": "the folder of the Parquet tables",
        "older": "the folder of the lake to compare with",
        "target": "a new folder for accepted/ and quarantine/",
        "archive": "the folder that holds log_data.parquet and song_data.parquet",
    }

    def add(
        command: Command, *folders: str, shows: bool = False
    ) -> argparse.ArgumentParser:
        name = command.__name__.strip("_").replace("_", "-")
        sub = commands.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        sub.set_defaults(command=command)
        for folder in folders:
            sub.add_argument(folder, help=places[folder])
        sub.add_argument(
            "--conf", type=_setting, action="append", default=[], metavar="KEY=VALUE"
        )
        if shows:
            sub.add_argument(
                "--output", help="write the result as Parquet to this new folder"
            )
            sub.add_argument(
                "--rows", type=int, default=20, help="or else show this many rows"
            )
        return sub

    sub = add(_refresh, "input", "lake")
    sub.add_argument(
        "--only", choices=["songs", "log"], help="rebuild only this feed's tables"
    )
    sub.add_argument(
        "--repeatable-ids", action="store_true", help="number plays in time order"
    )
    sub.add_argument(
        "--keep-blanks", action="store_true", help="do not turn blank text into null"
    )
    sub.add_argument(
        "--songs-by-year", action="store_true", help="no folder for each artist"
    )
    sub.add_argument("--rows-per-file", type=int, default=ROWS_PER_FILE)

    sub = add(_load_delivery, "input", "lake")
    sub.add_argument(
        "number", type=int, help="the delivery's number; each is loaded only once"
    )
    sub.add_argument(
        "files", nargs="*", help="its paths or patterns; by default all new log files"
    )

    add(_load_catalog, "input", "lake")
    add(_merge_users, "input", "lake").add_argument(
        "files", nargs="*", help="by default all"
    )
    sub = add(_merge_songs, "input", "lake")
    sub.add_argument(
        "landed", type=datetime.fromisoformat, help="when the files arrived, in UTC"
    )
    sub.add_argument("files", nargs="*", help="by default all")
    add(_export_wide, "lake")

    sub = add(_backfill, "input", "lake")
    sub.add_argument("year", type=int)
    sub.add_argument("month", type=int, choices=range(1, 13), metavar="month")
    sub.add_argument(
        "--also", nargs="+", default=[], help="loaded log files outside the input"
    )
    sub.add_argument(
        "--allow-fewer", action="store_true", help="even if the month loses facts"
    )

    add(_compact, "lake").add_argument("--rows-per-file", type=int, default=1_000_000)
    add(_erase_closed, "input", "lake")

    sub = add(_stream, "input", "lake")
    sub.add_argument("job", choices=[*CATALOG_STREAMS, *EVENT_STREAMS])
    sub.add_argument("--every", help='keep running at an interval such as "10 minutes"')
    sub.add_argument("--files-per-batch", type=int)
    sub.add_argument(
        "--max-age",
        default=UNLIMITED_FILE_AGE,
        help='forget older files, such as "30d"',
    )

    add(_quarantine, "input", "target", shows=True)
    add(_files, "input", shows=True)
    add(_summary, "lake", shows=True)
    add(_diff, "older", "lake", shows=True)
    add(_sql, "lake", shows=True).add_argument("statement")

    for command, folder, names in (
        (_report, "lake", [report.__name__ for report in LAKE_REPORTS]),
        (_query, "archive", list(discover_archive_queries())),
    ):
        sub = add(command, folder, shows=True)
        sub.add_argument(
            "name", choices=sorted(names), metavar="name", help="one of: %(choices)s"
        )
    return parser
