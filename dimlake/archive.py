"""The feed archive: a directory of Parquet tables that store the raw feeds as delivered.

``log_data`` and ``song_data`` hold raw records as strings, plus the arrival timestamp
``landed_at``. ``log_lines`` and ``song_lines`` hold feed files with one row per line.
``match_reviews`` holds manual reviews of candidate matches. Each is stored as ``<name>.parquet``.

Each package's ``queries`` module runs directly against an archive directory.
"""

from collections.abc import Sequence
from datetime import date
from functools import cached_property
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimlake.functions.times import time_literal
from dimlake.model.dimensions import dim_artists, dim_songs, dim_time, dim_users
from dimlake.model.facts import build_fact_rows
from dimlake.model.tables import DIM_ARTISTS, DIM_SONGS, DIM_TIME, DIM_USERS
from dimlake.sources.feeds import LOG_FEED, SONG_FEED, Feed, stage
from dimlake.sources.layout import Table

_LINE_SCHEMA = "file_path string, line_no bigint, line_text string"
_REVIEW_SCHEMA = (
    "review_id bigint, artist string, song string, length string, song_id string, "
    "is_match boolean, reviewed_at timestamp_ntz"
)


def raw_record_schema(feed: Feed) -> str:
    """Return the DDL schema of a feed's archived raw records."""
    return ", ".join(
        [*(f"{name} string" for name in feed.raw_names), "landed_at timestamp_ntz"]
    )


class Archive:
    """Lazy views of the archive in ``folder``, from raw records up to the star schema.

    Args:
        since, before: Include only records with ``landed_at`` in ``[since, before)``.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        since: date | None = None,
        before: date | None = None,
    ):
        self._spark = spark
        self._folder = folder
        self._since = since
        self._before = before

    def deliveries(self, split_dates: Sequence[date]) -> list["Archive"]:
        """Split the archive into consecutive deliveries, starting a new one at each split date."""
        bounds = pairwise([self._since, *sorted(split_dates), self._before])
        return [
            Archive(self._spark, self._folder, since, before)
            for since, before in bounds
        ]

    def records(self, feed: Feed) -> DataFrame:
        """Read a feed's raw records, including ``landed_at``."""
        df = self._read(feed.folder, raw_record_schema(feed))
        if self._since:
            df = df.filter(F.col("landed_at") >= time_literal(self._since))
        if self._before:
            df = df.filter(F.col("landed_at") < time_literal(self._before))
        return df

    def lines(self, feed: Feed) -> DataFrame:
        """Read a feed's raw lines as ``file_path``, ``line_no`` and ``line_text``."""
        return self._read(f"{feed.name}_lines", _LINE_SCHEMA)

    @cached_property
    def reviews(self) -> DataFrame:
        return self._read("match_reviews", _REVIEW_SCHEMA)

    @cached_property
    def events(self) -> DataFrame:
        """The staged event log with ``landed_at``."""
        return stage(self.records(LOG_FEED), LOG_FEED, carry=["landed_at"])

    @cached_property
    def catalog(self) -> DataFrame:
        """The staged song catalog with ``landed_at``."""
        return stage(self.records(SONG_FEED), SONG_FEED, carry=["landed_at"])

    @cached_property
    def facts(self) -> DataFrame:
        """The fact table without its surrogate key, which no report needs."""
        return build_fact_rows(self.events, self.catalog)

    @cached_property
    def songs(self) -> DataFrame:
        return dim_songs(self.catalog)

    @cached_property
    def artists(self) -> DataFrame:
        return dim_artists(self.catalog)

    @cached_property
    def users(self) -> DataFrame:
        return dim_users(self.events)

    @cached_property
    def times(self) -> DataFrame:
        return dim_time(self.events)

    @property
    def dimensions(self) -> dict[Table, DataFrame]:
        return {
            DIM_SONGS: self.songs,
            DIM_ARTISTS: self.artists,
            DIM_USERS: self.users,
            DIM_TIME: self.times,
        }

    def _read(self, table_name: str, schema: str) -> DataFrame:
        return self._spark.read.schema(schema).parquet(
            f"{self._folder}/{table_name}.parquet"
        )
