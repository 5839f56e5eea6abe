"""Full refresh: build and validate five Parquet tables from both JSON feeds.

Each feed is parsed once, and its staged columns are materialized for the tables that need them.
Every table is fully overwritten, so an interrupted refresh can simply be rerun. Until then,
:meth:`Lake.read` rejects reads of all its tables. Check results are logged and returned; they never
fail the job.

The lake also stores the staged catalog and the loaded file names, so that the jobs in
:mod:`dimlake.plans.upkeep` can continue incrementally.
"""

import logging
from collections.abc import Callable
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, Row, SparkSession

from dimlake.model import dimensions
from dimlake.model.facts import build_repairable_facts
from dimlake.model.tables import (
    CATALOG_RECORDS,
    DIM_ARTISTS,
    DIM_SONGS,
    DIM_TIME,
    FACT_SONGPLAYS,
    REPAIRABLE_FACTS,
    USERS_WITH_LAST_SEEN,
)
from dimlake.plans.fact_store import FactStore
from dimlake.plans.incremental import STAR_COLUMNS
from dimlake.plans.suppression import drop_erased_users
from dimlake.quality.keys import KeyCheck, check_key, matched_plays
from dimlake.sources.feeds import LOG_FEED, SONG_FEED, Feed
from dimlake.sources.json_lines import stage_files
from dimlake.sources.lake import Lake
from dimlake.sources.layout import ROWS_PER_FILE, Table
from dimlake.workspace import Scratch, run_concurrently

logger = logging.getLogger(__name__)

_CATALOG_TABLES = (CATALOG_RECORDS, DIM_SONGS, DIM_ARTISTS)
_ACTIVITY_TABLES = (USERS_WITH_LAST_SEEN, DIM_TIME, FACT_SONGPLAYS)


@dataclass
class RefreshReport:
    """Data quality results: a key check for each written table, and a sample matched play."""

    key_checks: dict[str, KeyCheck] = field(default_factory=dict)
    matched_play: Row | None = None


class Refresh:
    """A single refresh of the lake under ``output_root`` from the feeds under ``input_root``.

    Use it as a context manager; the staged feeds are removed on exit.

    Args:
        repeatable_ids: Number plays 1 to N in time order instead of using sparse ids.
        keep_blanks: Preserve blank strings instead of converting them to null.
        songs_table: The song dimension's layout. The default is partitioned by year and
            artist; a catalog with very many artists is better partitioned by year alone.
        rows_per_file: Maximum rows per file; larger tables or partitions are split across files.
        on_written: Callback invoked with each table as soon as it is written.
    """

    def __init__(
        self,
        spark: SparkSession,
        input_root: str,
        output_root: str,
        *,
        repeatable_ids: bool = False,
        keep_blanks: bool = False,
        songs_table: Table = DIM_SONGS,
        rows_per_file: int = ROWS_PER_FILE,
        on_written: Callable[[Table], None] = lambda table: None,
    ):
        self.lake = Lake(spark, output_root)
        self.report = RefreshReport()
        self._spark = spark
        self._input_root = input_root
        self._repeatable_ids = repeatable_ids
        self._keep_blanks = keep_blanks
        self._songs_table = songs_table
        self._rows_per_file = rows_per_file
        self._on_written = on_written
        self._scratch = Scratch(spark)

    def __enter__(self) -> "Refresh":
        return self

    def __exit__(self, *error: object) -> None:
        self._scratch.close()

    def staged(self, feed: Feed) -> DataFrame:
        """Return a feed's staged records lazily; each action parses the files again."""
        return stage_files(
            self._spark, self._input_root, feed, keep_blanks=self._keep_blanks
        )

    def stage_catalog(self) -> DataFrame:
        """Parse and materialize the song feed for both the catalog job and the log job."""
        return self._scratch.materialize(self.staged(SONG_FEED))

    def stage_events(self) -> DataFrame:
        """Parse and materialize the log feed, keeping the columns that the star schema needs."""
        return self._scratch.materialize(self.staged(LOG_FEED).select(*STAR_COLUMNS))

    def write_catalog_tables(self, catalog: DataFrame) -> None:
        """Check and write the song and artist dimensions."""
        run_concurrently(
            self._spark,
            lambda: self.lake.write(CATALOG_RECORDS, catalog, arranged=True),
            lambda: self._write_dimension(
                self._songs_table, dimensions.dim_songs(catalog)
            ),
            lambda: self._write_dimension(DIM_ARTISTS, dimensions.dim_artists(catalog)),
        )

    def write_activity_tables(self, events: DataFrame, catalog: DataFrame) -> None:
        """Check and write the user and time dimensions, then the facts that reference them."""
        users = dimensions.latest_profiles(events).withColumnRenamed("ts", "last_seen")
        users = drop_erased_users(self.lake, users)
        run_concurrently(
            self._spark,
            lambda: self._write_dimension(USERS_WITH_LAST_SEEN, users),
            lambda: self._write_dimension(DIM_TIME, dimensions.dim_time(events)),
        )
        self._write_facts(events, catalog)

    def _sized(self, table: Table) -> Table:
        return replace(table, rows_per_file=self._rows_per_file)

    def _write_dimension(self, table: Table, df: DataFrame) -> None:
        df = self._scratch.materialize(df)
        self.report.key_checks[table.name], _ = run_concurrently(
            self._spark,
            lambda: check_key(table, df),
            lambda: self.lake.write(self._sized(table), df),
        )
        self._on_written(table)

    def _write_facts(self, events: DataFrame, catalog: DataFrame) -> None:
        store = FactStore(self.lake, self._sized(REPAIRABLE_FACTS))
        facts = build_repairable_facts(events, catalog)
        store.overwrite(facts, repeatable_ids=self._repeatable_ids, files=events)
        self._on_written(FACT_SONGPLAYS)

        stored_facts = self.lake.read(FACT_SONGPLAYS)
        self.report.key_checks[FACT_SONGPLAYS.name] = check_key(
            FACT_SONGPLAYS, stored_facts
        )
        sample = matched_plays(stored_facts).select(
            "songplay_id", "start_time", "song_id", "artist_id"
        )
        self.report.matched_play = sample.first()
        if self.report.matched_play is None:
            logger.warning("no play matched a catalog song")
        else:
            logger.info(
                "a play that matched a song: %s", self.report.matched_play.asDict()
            )


def refresh_lake(
    spark: SparkSession, input_root: str, output_root: str, **options
) -> RefreshReport:
    """Rebuild all five tables from both feeds; see :class:`Refresh` for the options."""
    with Refresh(spark, input_root, output_root, **options) as run:
        catalog, events = run_concurrently(spark, run.stage_catalog, run.stage_events)
        with run.lake.refreshing([*_CATALOG_TABLES, *_ACTIVITY_TABLES]):
            run_concurrently(
                spark,
                lambda: run.write_catalog_tables(catalog),
                lambda: run.write_activity_tables(events, catalog),
            )
    return run.report


def load_song_feed(
    spark: SparkSession, input_root: str, output_root: str, **options
) -> tuple[RefreshReport, DataFrame]:
    """Rebuild only the song and artist dimensions.

    Also returns the staged catalog, which :func:`load_log_feed` can reuse without parsing it again.
    """
    with Refresh(spark, input_root, output_root, **options) as run:
        catalog = run.stage_catalog()
        with run.lake.refreshing(_CATALOG_TABLES):
            run.write_catalog_tables(catalog)
    return run.report, run.lake.read(CATALOG_RECORDS)


def load_log_feed(
    spark: SparkSession,
    input_root: str,
    output_root: str,
    catalog: DataFrame | None = None,
    **options,
) -> RefreshReport:
    """Rebuild only the user and time dimensions and the fact table.

    Plays are matched against the staged ``catalog`` if given, otherwise against the song feed.
    """
    with Refresh(spark, input_root, output_root, **options) as run:
        get_catalog = run.stage_catalog if catalog is None else lambda: catalog
        events, songs = run_concurrently(spark, run.stage_events, get_catalog)
        with run.lake.refreshing(_ACTIVITY_TABLES):
            run.write_activity_tables(events, songs)
    return run.report
