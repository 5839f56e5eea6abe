"""Stream log events into the star schema."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimlake.model.dimensions import USER_PROFILE_COLUMNS, latest_profiles
from dimlake.model.tables import (
    CATALOG_RECORDS,
    DIM_TIME,
    DIM_USERS,
    FACT_SONGPLAYS,
    USERS_WITH_LAST_SEEN,
)
from dimlake.plans.incremental import STAR_COLUMNS, add_events
from dimlake.sources.buckets import N_BUCKETS, BucketStore
from dimlake.sources.lake import Lake
from dimlake.sources.layout import Table
from dimlake.streaming.job import StreamJob

LIVE_USERS = Table(
    "live_users", f"{DIM_USERS.columns}, last_seen timestamp_ntz", key=("user_id",)
)


class LogToLake(StreamJob):
    """Appends each play to the fact table, and updates the user and time dimensions.

    Late plays are never dropped; each goes to the month partition of its start time. Files already
    loaded by a refresh or a delivery are skipped.

    Args:
        catalog: The staged catalog, stored or materialized. Defaults to the one in the lake.
    """

    name = "log_to_lake"

    def __init__(self, lake: Lake, catalog: DataFrame | None = None):
        super().__init__(lake)
        self._catalog = catalog

    def prepare(self, events: DataFrame) -> DataFrame:
        return events.select(*(name for name in STAR_COLUMNS if name in events.columns))

    def apply(self, batch_df: DataFrame, batch_id: str) -> None:
        lake = self.lake
        for table in (DIM_TIME, USERS_WITH_LAST_SEEN):
            lake.create_if_missing(table)
        catalog = lake.read(CATALOG_RECORDS) if self._catalog is None else self._catalog
        add_events(lake, batch_df, catalog, batch_id)

    def read(self) -> DataFrame:
        return self.lake.read(FACT_SONGPLAYS)


class LiveUsers(StreamJob):
    """Upserts each user's latest profile and ``last_seen`` time into the user dimension.

    Stored rows and new events are merged with the dimension's latest-record rule, so stale events
    and replayed batches have no effect. A batch touches only the buckets that hold its users.
    """

    name = "live_users"

    def __init__(self, lake: Lake, n_buckets: int = N_BUCKETS):
        super().__init__(lake)
        self._users = BucketStore(lake, LIVE_USERS, n_buckets)

    def prepare(self, events: DataFrame) -> DataFrame:
        return events.select(
            "user_id", *USER_PROFILE_COLUMNS, F.col("ts").alias("last_seen")
        )

    def apply(self, batch_df: DataFrame, batch_id: str) -> None:
        self._users.merge(batch_df, partial(latest_profiles, time="last_seen"))

    def read(self) -> DataFrame:
        return self._users.read()
