"""Incremental loads and backfills of the fact table between full refreshes.

If the lake has user and time dimensions, these jobs update them first, so that readers never see a
fact without its user or time row.
"""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimlake.functions.times import time_literal
from dimlake.model.dimensions import USER_PROFILE_COLUMNS, dim_time, latest_profiles
from dimlake.model.facts import build_repairable_facts
from dimlake.model.tables import (
    DIM_TIME,
    REPAIRABLE_FACTS,
    USERS_WITH_LAST_SEEN,
    month_partition_path,
)
from dimlake.operators.joins import lookup_join, split_by_keys
from dimlake.plans.fact_store import FactStore
from dimlake.plans.suppression import drop_erased_users
from dimlake.sources.lake import Lake
from dimlake.workspace import Scratch, run_concurrently

DELIVERED_FACTS = REPAIRABLE_FACTS.extended("delivery int")

# Staged event columns required to build the star schema.
STAR_COLUMNS = (
    *(
        "page",
        "ts",
        "artist",
        "song",
        "user_id",
        "session_id",
        "location",
        "user_agent",
    ),
    *USER_PROFILE_COLUMNS,
    "file_path",
)


class ShrinkingBackfillError(RuntimeError):
    """A recomputed month has fewer facts than the stored one, so its input may be incomplete."""


def load_delivery(
    lake: Lake, events: DataFrame, catalog: DataFrame, delivery: int
) -> bool:
    """Append the plays of one numbered log delivery to the fact table, exactly once.

    Only this delivery is read; see :func:`add_events`. Returns False without appending anything if
    the delivery was already loaded.
    """
    return add_events(lake, events, catalog, f"delivery-{delivery}", delivery)


def add_events(
    lake: Lake,
    events: DataFrame,
    catalog: DataFrame,
    load_name: str,
    delivery: int | None = None,
) -> bool:
    """Load staged events into the star schema, using ``load_name`` as the idempotency key.

    Late-arriving plays go to the month in which they started, and existing facts are never
    rewritten. If the events have a ``file_path``, files already loaded by any job are skipped.
    """
    store = FactStore(lake, DELIVERED_FACTS)
    lake.recover(store.table)
    if lake.has_change(store.table, load_name):
        return False

    events = events.select(
        *(column for column in STAR_COLUMNS if column in events.columns)
    )
    updates = {DIM_TIME: add_seconds, USERS_WITH_LAST_SEEN: update_users}
    updates = [update for table, update in updates.items() if lake.exists(table)]
    with Scratch(lake.spark) as scratch:
        files = None
        if "file_path" in events.columns:
            new_events = lookup_join(
                events, store.loaded_files(), ["file_path"], "anti"
            )
            events = files = scratch.materialize(new_events)
        if updates:
            run_concurrently(
                lake.spark, *(partial(update, lake, events) for update in updates)
            )
        facts = build_repairable_facts(events, catalog)
        store.append_once(
            facts.withColumn("delivery", F.lit(delivery).cast("int")), load_name, files
        )
    return True


def backfill_month(
    lake: Lake,
    events: DataFrame,
    catalog: DataFrame,
    year: int,
    month: int,
    *,
    allow_fewer: bool = False,
) -> None:
    """Recompute one month of the fact table from ``events``, leaving other partitions untouched.

    ``events`` must contain all of that month's plays, however and whenever they were loaded. The
    result matches a full refresh: it has new ids and no extra columns such as ``delivery``.

    Raises:
        ShrinkingBackfillError: If the month's row count would decrease and ``allow_fewer`` is not
            set. The stored facts are left unchanged.
    """
    store = FactStore(lake, REPAIRABLE_FACTS)
    partitions = [month_partition_path(year, month)]

    def validate_row_count(recomputed: DataFrame) -> None:
        before = lake.read_partitions(store.table, partitions).count()
        after = recomputed.count()
        if after < before:
            raise ShrinkingBackfillError(
                f"{year}-{month:02d} would go from {before} facts to {after}"
            )

    month_events = filter_events_by_month(events, year, month)
    if lake.exists(DIM_TIME):
        add_seconds(lake, month_events)
    if lake.exists(USERS_WITH_LAST_SEEN):
        update_users(lake, month_events)
    check = None if allow_fewer else validate_row_count
    store.replace_months(
        partitions, build_repairable_facts(month_events, catalog), check=check
    )


def filter_events_by_month(events: DataFrame, year: int, month: int) -> DataFrame:
    return events.filter((F.year("ts") == year) & (F.month("ts") == month))


def add_seconds(lake: Lake, events: DataFrame) -> None:
    """Idempotently append the play start times that are missing from the time dimension."""
    lake.recover(DIM_TIME)
    with Scratch(lake.spark) as scratch:
        incoming = scratch.materialize(dim_time(events))
        existing = lake.read_partitions(DIM_TIME, DIM_TIME.partitions_of(incoming))
        lake.write(DIM_TIME, incoming.join(existing, "start_time", "anti"), "append")


def update_users(lake: Lake, events: DataFrame) -> None:
    """Upsert the latest profile for each user; stale and duplicate events have no effect."""
    lake.recover(USERS_WITH_LAST_SEEN)
    # Treat a null last_seen as the oldest time, so any event supersedes the stored profile.
    last_seen = F.coalesce("last_seen", time_literal(date.min))
    existing = lake.read(USERS_WITH_LAST_SEEN).withColumn("last_seen", last_seen)
    with Scratch(lake.spark) as scratch:
        incoming = drop_erased_users(lake, latest_profiles(events)).withColumnRenamed(
            "ts", "last_seen"
        )
        incoming = scratch.materialize(incoming)
        matched, unmatched = split_by_keys(existing, incoming, ["user_id"])
        merged = latest_profiles(matched.unionByName(incoming), "last_seen")
        lake.replace_partitions(
            USERS_WITH_LAST_SEEN, [""], merged.unionByName(unmatched)
        )
