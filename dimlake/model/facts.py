"""The fact table, with one row per play and matching catalog record."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimlake.model.plays import MATCH_KEY, match_plays
from dimlake.operators.keys import with_sequential_key, with_unique_key
from dimlake.operators.selection import ascending

FACT_ATTRIBUTES = (
    "user_id",
    "level",
    "song_id",
    "artist_id",
    "session_id",
    "location",
    "user_agent",
)


def select_fact_columns(
    plays: DataFrame, extra_cols: Sequence[str | Column] = ()
) -> DataFrame:
    """Select the fact columns, except the surrogate key, from plays with song and artist ids."""
    return plays.select(
        F.col("ts").alias("start_time"),
        F.year("ts").alias("year"),
        F.month("ts").alias("month"),
        *FACT_ATTRIBUTES,
        *extra_cols,
    )


def build_fact_rows(
    events: DataFrame, catalog: DataFrame, extra_cols: Sequence[str] = ()
) -> DataFrame:
    """Build fact rows without a surrogate key, passing through ``extra_cols`` from the events.

    Unmatched, anonymous and duplicate plays are all kept.
    """
    return select_fact_columns(match_plays(events, catalog), extra_cols)


def build_repairable_facts(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Build fact rows with ``matched_in`` set to "early", or "none" plus the match key to retry."""
    facts = select_fact_columns(match_plays(events, catalog), ["matched", *MATCH_KEY])
    return with_match_label(facts, "early")


def with_match_label(facts: DataFrame, label: str) -> DataFrame:
    """Replace the ``matched`` flag with ``matched_in`` and null the match key of matched rows."""
    is_matched = F.col("matched")
    return facts.withColumns(
        {
            "matched_in": F.when(is_matched, label).otherwise("none"),
            **{key: F.when(~is_matched, F.col(key)) for key in MATCH_KEY},
        }
    ).drop("matched")


def with_play_ids(facts: DataFrame, *, repeatable: bool = False) -> DataFrame:
    """Add the ``songplay_id`` surrogate key as the first column.

    Args:
        repeatable: Assign deterministic ids 1 to N in time order, at the cost of a sort.
            Otherwise ids are unique but not consecutive, and add no overhead.
    """
    if repeatable:
        return with_sequential_key(
            facts, "songplay_id", ascending("start_time", *FACT_ATTRIBUTES)
        )
    return with_unique_key(facts, "songplay_id")


def fact_songplays(
    events: DataFrame, catalog: DataFrame, *, repeatable_ids: bool = False
) -> DataFrame:
    """Build the fact table from staged events and the staged catalog."""
    return with_play_ids(build_fact_rows(events, catalog), repeatable=repeatable_ids)
