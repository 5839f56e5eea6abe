"""Upserts into dimensions with exactly one row per key, one delivery at a time.

Each stored row retains its ranking columns, so it can be ranked together with incoming records.
A merge is therefore an aggregation that is idempotent and independent of delivery order.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimlake.functions.times import time_literal
from dimlake.model.dimensions import (
    SONG_ATTRIBUTES,
    USER_PROFILE_COLUMNS,
    filter_songs_with_id,
)
from dimlake.model.tables import DIM_SONGS, DIM_USERS
from dimlake.operators.selection import drop_null_keys, sort_key
from dimlake.plans.suppression import drop_erased_users
from dimlake.sources.buckets import N_BUCKETS, BucketStore
from dimlake.sources.lake import Lake
from dimlake.sources.layout import Table

CURRENT_USERS = Table(
    "current_users",
    f"{DIM_USERS.columns}, first_seen timestamp_ntz, last_seen timestamp_ntz, last_item int",
    key=("user_id",),
)
CURRENT_SONGS = Table(
    "current_songs",
    f"{DIM_SONGS.columns}, first_landed_at timestamp_ntz, last_landed_at timestamp_ntz",
    key=("song_id",),
)


def upsert_users(lake: Lake, events: DataFrame, n_buckets: int = N_BUCKETS) -> None:
    """Merge staged events into ``CURRENT_USERS``; a late event never overwrites a newer profile.

    The profile comes from the latest event. Ties are broken by the highest ``item_in_session``,
    then by the smallest profile values.
    """
    incoming = drop_null_keys(
        drop_erased_users(lake, events), "user_id", "ts"
    ).withColumns(
        {
            "first_seen": F.col("ts"),
            "last_seen": F.col("ts"),
            "last_item": F.col("item_in_session"),
        }
    )
    rank_key = sort_key(
        _descending_time_key("last_seen"),
        -F.col("last_item").cast("bigint"),
        *map(F.col, USER_PROFILE_COLUMNS),
    )
    _merge(lake, CURRENT_USERS, incoming, rank_key, "first_seen", n_buckets)


def merge_songs(lake: Lake, catalog: DataFrame, n_buckets: int = N_BUCKETS) -> None:
    """Merge staged records into ``CURRENT_SONGS``, keeping the latest by ``landed_at``.

    Ties are broken by the smallest attribute values. Songs are never deleted.
    """
    incoming = filter_songs_with_id(catalog).withColumns(
        {"first_landed_at": F.col("landed_at"), "last_landed_at": F.col("landed_at")}
    )
    rank_key = sort_key(
        _descending_time_key("last_landed_at"), *map(F.col, SONG_ATTRIBUTES)
    )
    _merge(lake, CURRENT_SONGS, incoming, rank_key, "first_landed_at", n_buckets)


def _merge(
    lake: Lake,
    table: Table,
    incoming: DataFrame,
    rank_key: Column,
    first_ts_col: str,
    n_buckets: int,
) -> None:
    """Upsert each key's row with the lowest ``rank_key``, keeping the minimum ``first_ts_col``."""
    value_cols = [
        name for name in table.names if name not in (*table.key, first_ts_col)
    ]
    best_row = F.min_by(F.struct(*value_cols), rank_key).alias("best")

    def deduplicate(df: DataFrame) -> DataFrame:
        merged = df.groupBy(*table.key).agg(
            best_row, F.min(first_ts_col).alias(first_ts_col)
        )
        return merged.select(*table.key, "best.*", first_ts_col)

    BucketStore(lake, table, n_buckets).merge(
        incoming.select(*table.names), deduplicate
    )


def _descending_time_key(time: str) -> Column:
    return time_literal(date(1970, 1, 1)) - F.col(time)
