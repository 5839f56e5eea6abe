"""Sessionize each user's plays into listening spells, separated by an inactivity gap."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dimlake.analytics.measures import n_plays
from dimlake.functions.times import day_of, seconds_between, time_bucket_index
from dimlake.model.plays import filter_plays
from dimlake.operators.joins import split_by_keys
from dimlake.operators.selection import drop_null_keys
from dimlake.sources.lake import Lake
from dimlake.sources.layout import Table
from dimlake.streaming.job import StreamJob
from dimlake.workspace import Scratch

LISTENING_SPELLS = Table(
    "listening_spells",
    "user_id bigint, spell_start timestamp_ntz, spell_end timestamp_ntz, n_plays bigint, "
    "first_day date, last_day date",
    key=("user_id", "spell_start"),
    partition_by=("first_day", "last_day"),
)


class ListeningSpells(StreamJob):
    """Maintains each user's spells, including open ones. A late play may extend one or merge two.

    Streaming session windows would need a watermark, which drops late plays. Instead, new plays are
    merged with the stored spells. These are partitioned by first and last day, so partition pruning
    finds every spell a batch can affect, however long, and other partitions are left untouched.

    Args:
        gap: The maximum inactivity gap within a spell, in seconds.
    """

    name = "listening_spells"

    def __init__(self, lake: Lake, gap: int = 1800):
        super().__init__(lake)
        self._gap = gap

    def prepare(self, events: DataFrame) -> DataFrame:
        return drop_null_keys(filter_plays(events), "user_id").select("user_id", "ts")

    def apply(self, batch_df: DataFrame, batch_id: str) -> None:
        self.lake.recover(LISTENING_SPELLS)
        with Scratch(self.lake.spark) as scratch:
            partials_df = scratch.materialize(
                aggregate_partial_spells(batch_df, self._gap)
            )
            partitions = self._partitions_near(partials_df)
            existing_df = self.lake.read_partitions(
                LISTENING_SPELLS, partitions
            ).select(*partials_df.columns)
            matched_df, unmatched_df = split_by_keys(
                existing_df, partials_df, ["user_id"]
            )
            merged_df = merge_spells(matched_df.unionByName(partials_df), self._gap)
            spells = merged_df.unionByName(unmatched_df).withColumns(
                {
                    "first_day": day_of(F.col("spell_start")),
                    "last_day": day_of(F.col("spell_end")),
                }
            )
            self.lake.replace_partitions(
                LISTENING_SPELLS, partitions, spells, name=batch_id
            )

    def read(self) -> DataFrame:
        return self.lake.read(LISTENING_SPELLS).drop(*LISTENING_SPELLS.partition_by)

    def _partitions_near(self, partials_df: DataFrame) -> list[str]:
        gap = F.lit(self._gap).cast("interval second")
        day_range = F.sequence(
            day_of(F.col("spell_start") - gap), day_of(F.col("spell_end") + gap)
        )
        days_df = partials_df.select(
            F.explode(day_range.cast("array<string>"))
        ).distinct()
        affected_days = [day for (day,) in days_df.collect()]

        def overlaps_affected_days(partition: str) -> bool:
            first_day, last_day = (
                part.partition("=")[2] for part in partition.split("/")
            )
            return any(first_day <= day <= last_day for day in affected_days)

        return list(
            filter(overlaps_affected_days, self.lake.partitions(LISTENING_SPELLS))
        )


def aggregate_partial_spells(plays: DataFrame, gap: int) -> DataFrame:
    """Pre-aggregate each user's plays into ``gap``-second buckets, which never span two spells.

    This plain aggregation reduces even the most active user to a few dozen rows per day.
    """
    return (
        plays.groupBy("user_id", time_bucket_index(F.col("ts"), gap).alias("slot"))
        .agg(
            F.min("ts").alias("spell_start"), F.max("ts").alias("spell_end"), n_plays()
        )
        .drop("slot")
    )


def merge_spells(spells: DataFrame, gap: int) -> DataFrame:
    """Merge each user's partial or full spells that overlap or are at most ``gap`` seconds apart."""
    user_window = Window.partitionBy("user_id").orderBy("spell_start", "spell_end")
    max_prev_end = F.max("spell_end").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spells.withColumn(
            "opens", seconds_between(max_prev_end, F.col("spell_start")) > gap
        )
        .withColumn("spell", F.count_if("opens").over(user_window))
        .groupBy("user_id", "spell")
        .agg(
            F.min("spell_start").alias("spell_start"),
            F.max("spell_end").alias("spell_end"),
            F.sum("n_plays").alias("n_plays"),
        )
        .drop("spell")
    )
