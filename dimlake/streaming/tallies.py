"""Incremental aggregations that accept arbitrarily late plays.

Without a watermark, a streaming aggregation would keep every listener for every hour in executor
state indefinitely. These jobs keep that state in the lake instead: each batch appends its own
partial aggregates, and only the affected periods are recomputed. Partial aggregates are
partitioned by day, so other days are neither read nor rewritten.
"""

from abc import abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimlake.analytics.charts import count_daily_song_plays, rank_top_songs
from dimlake.analytics.measures import n_listeners, n_plays
from dimlake.functions.times import SECONDS_PER_DAY, day_of, hour_start, month_start
from dimlake.model.plays import MATCH_KEY, filter_plays, keyed_plays, match_catalog
from dimlake.operators.joins import lookup_join
from dimlake.operators.selection import distinct_rows
from dimlake.quality.deliveries import landed_later_than
from dimlake.sources.lake import Lake
from dimlake.sources.layout import Table
from dimlake.streaming.job import StreamJob
from dimlake.workspace import Scratch, run_concurrently


class IncrementalAggregationJob(StreamJob):
    """Maintains a ``result`` per ``period`` from the partial aggregates in ``tallies``.

    Partial aggregates are partitioned by ``day``. The result is partitioned by ``day`` too, or by
    ``month`` if each period has only a few rows.
    """

    period: str
    tallies: Table
    result: Table

    @abstractmethod
    def tally(self, batch_df: DataFrame) -> DataFrame:
        """Compute the partial aggregates for one micro-batch."""

    @abstractmethod
    def summarize(self, partials_df: DataFrame) -> DataFrame:
        """Combine all partial aggregates of the affected periods into result rows."""

    def apply(self, batch_df: DataFrame, batch_id: str) -> None:
        lake, period = self.lake, F.col(self.period)
        partition_columns = {"day": day_of(period), "month": month_start(period)}
        lake.recover(self.result)
        with Scratch(lake.spark) as scratch:
            new_partials_df = scratch.materialize(
                self.tally(batch_df).withColumns(partition_columns)
            )
            _, periods, day_partitions, result_partitions = run_concurrently(
                lake.spark,
                lambda: lake.append_once(self.tallies, new_partials_df, batch_id),
                lambda: scratch.materialize(
                    distinct_rows(new_partials_df, self.period)
                ),
                lambda: self.tallies.partitions_of(new_partials_df),
                lambda: self.result.partitions_of(new_partials_df),
            )
            partials_df = lake.read_partitions(self.tallies, day_partitions)
            recomputed_df = self.summarize(
                lookup_join(partials_df, periods, [self.period], "semi")
            )
            existing_df = lake.read_partitions(self.result, result_partitions)
            unchanged_df = lookup_join(existing_df, periods, [self.period], "anti")
            result_df = unchanged_df.unionByName(
                recomputed_df.withColumns(partition_columns).select(
                    *existing_df.columns
                )
            )
            lake.replace_partitions(self.result, result_partitions, result_df)

    def read(self) -> DataFrame:
        result_df = self.lake.read_partitions(
            self.result, self.lake.partitions(self.result)
        )
        return result_df.drop(*self.result.partition_by)


class HourlyPlays(IncrementalAggregationJob):
    """Counts plays, exact distinct listeners and plays over a day late, per hour and level."""

    name = "hourly_plays"
    period = "hour_start"
    tallies = Table(
        "hourly_play_tallies",
        "day date, hour_start timestamp_ntz, level string, user_id bigint, n_plays bigint, "
        "n_late bigint",
        key=("hour_start",),
        partition_by=("day",),
    )
    result = Table(
        "hourly_plays",
        "month date, hour_start timestamp_ntz, level string, n_plays bigint, n_listeners bigint, "
        "n_late bigint",
        key=("hour_start", "level"),
        partition_by=("month",),
    )

    def prepare(self, events: DataFrame) -> DataFrame:
        return filter_plays(events).select(
            hour_start(F.col("ts")).alias("hour_start"),
            "level",
            "user_id",
            landed_later_than(SECONDS_PER_DAY).alias("late"),
        )

    def tally(self, batch_df: DataFrame) -> DataFrame:
        return batch_df.groupBy("hour_start", "level", "user_id").agg(
            n_plays(), F.count_if("late").alias("n_late")
        )

    def summarize(self, partials_df: DataFrame) -> DataFrame:
        return partials_df.groupBy("hour_start", "level").agg(
            F.sum("n_plays").alias("n_plays"),
            n_listeners(),
            F.sum("n_late").alias("n_late"),
        )


class DailyTopSongs(IncrementalAggregationJob):
    """Ranks each day's most played catalog songs.

    Counts are kept for all songs, so any of them can enter the ranking later.

    Args:
        catalog: The staged catalog. Every batch reads it, so pass a stored or materialized one.
    """

    name = "daily_top_songs"
    period = "play_date"
    tallies = Table(
        "daily_song_tallies",
        "day date, play_date date, song_id string, n_plays bigint",
        key=("play_date",),
        partition_by=("day",),
    )
    result = Table(
        "daily_top_songs",
        "month date, play_date date, position int, song_id string, n_plays bigint",
        key=("play_date", "position"),
        partition_by=("month",),
    )

    def __init__(self, lake: Lake, catalog: DataFrame, size: int = 10):
        super().__init__(lake)
        self._catalog = catalog
        self._size = size

    def prepare(self, events: DataFrame) -> DataFrame:
        return keyed_plays(events).select(F.col("ts").alias("start_time"), *MATCH_KEY)

    def tally(self, batch_df: DataFrame) -> DataFrame:
        return count_daily_song_plays(match_catalog(batch_df, self._catalog))

    def summarize(self, partials_df: DataFrame) -> DataFrame:
        counts_df = partials_df.groupBy("play_date", "song_id").agg(
            F.sum("n_plays").alias("n_plays")
        )
        return rank_top_songs(counts_df, "play_date", self._size)
