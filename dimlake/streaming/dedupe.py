"""Deduplicate plays from a log with at-least-once delivery."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimlake.functions.times import SECONDS_PER_DAY, day_of
from dimlake.model.plays import filter_plays
from dimlake.operators.joins import split_by_keys, anti_join_keys
from dimlake.quality.deliveries import landed_later_than
from dimlake.sources.lake import Lake
from dimlake.sources.layout import Table
from dimlake.streaming.job import StreamJob
from dimlake.workspace import Scratch, run_concurrently

# The log has no event ID, so these columns form a play's natural key.
DEDUPE_KEYS = ("user_id", "session_id", "item_in_session", "ts", "artist", "song")

_COLUMNS = (
    "user_id bigint, session_id bigint, item_in_session int, ts timestamp_ntz, artist string, "
    "song string"
)
DISTINCT_PLAYS = Table(
    "distinct_plays", f"{_COLUMNS}, day date", key=("ts",), partition_by=("day",)
)
TOO_LATE_PLAYS = Table(
    "too_late_plays", f"{_COLUMNS}, landed_at timestamp_ntz", key=("ts",)
)


class DedupePlays(StreamJob):
    """Writes each distinct play once, and routes plays that arrive too late to a separate table.

    Duplicates share an event time, so a batch is compared only with the day partitions it touches,
    which the lateness limit bounds. Unlike with a watermark, lateness is evaluated per play: a
    timestamp years in the future can neither expire other plays nor bypass deduplication.

    Args:
        limit: The maximum delay between a play's event time and its arrival, in seconds.
    """

    name = "dedupe_plays"

    def __init__(self, lake: Lake, limit: int = 7 * SECONDS_PER_DAY):
        super().__init__(lake)
        self._limit = limit

    def prepare(self, events: DataFrame) -> DataFrame:
        return filter_plays(events).select(*DEDUPE_KEYS, "landed_at")

    def apply(self, batch_df: DataFrame, batch_id: str) -> None:
        is_too_late = landed_later_than(self._limit)
        with Scratch(self.lake.spark) as scratch:
            plays = scratch.materialize(batch_df)
            run_concurrently(
                self.lake.spark,
                lambda: self.lake.append_once(
                    TOO_LATE_PLAYS, plays.filter(is_too_late), batch_id
                ),
                lambda: self._append_new(plays.filter(~is_too_late), batch_id, scratch),
            )

    def read(self) -> DataFrame:
        return self.lake.read(DISTINCT_PLAYS).select(*DEDUPE_KEYS)

    def _append_new(self, plays: DataFrame, batch_id: str, scratch: Scratch) -> None:
        self.lake.recover(DISTINCT_PLAYS)
        plays = plays.select(*DEDUPE_KEYS, day_of(F.col("ts")).alias("day"))
        existing_df = self.lake.read_partitions(
            DISTINCT_PLAYS, DISTINCT_PLAYS.partitions_of(plays)
        )
        matched_df, _ = split_by_keys(existing_df, plays, ["ts", "session_id"])
        new_plays = anti_join_keys(plays.distinct(), matched_df.select(*DEDUPE_KEYS))
        self.lake.append_once(DISTINCT_PLAYS, scratch.materialize(new_plays), batch_id)
