"""Data erasure for users who have closed their accounts."""

import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimlake.model.tables import DIM_USERS, FACT_SONGPLAYS
from dimlake.operators.joins import lookup_join
from dimlake.operators.selection import distinct_rows, drop_null_keys
from dimlake.plans.suppression import record_erased_users
from dimlake.sources.lake import Lake
from dimlake.sources.layout import Table
from dimlake.workspace import Scratch, run_concurrently

logger = logging.getLogger(__name__)


def get_closed_accounts(events: DataFrame) -> DataFrame:
    """Return the ``user_id`` of each closed account, even if the closure has no timestamp."""
    closure_events = drop_null_keys(events, "user_id").filter(
        F.col("page") == "CloseAccount"
    )
    return distinct_rows(closure_events, "user_id")


def erase_users(
    lake: Lake, users: DataFrame, tables: Sequence[Table] = (DIM_USERS, FACT_SONGPLAYS)
) -> dict[str, dict[str, int]]:
    """Hard-delete all rows of ``users`` from ``tables`` by rewriting the affected partitions.

    Other partitions are left untouched, and anonymous rows are retained. Hashes of the ids are
    recorded so that later refreshes, loads and streams suppress these users. Returns the number
    of deleted rows by table name and partition.
    """
    with Scratch(lake.spark) as scratch:
        ids = scratch.materialize(distinct_rows(users, F.col("user_id").cast("bigint")))
        record_erased_users(lake, ids)
        deleted_counts = run_concurrently(
            lake.spark,
            *(partial(_erase_from_table, lake, table, ids) for table in tables)
        )
    for folder in lake.leftovers():
        logger.warning(
            "%s was left by a stopped job and may hold rows of erased users", folder
        )
    return {table.name: counts for table, counts in zip(tables, deleted_counts)}


def _erase_from_table(lake: Lake, table: Table, ids: DataFrame) -> dict[str, int]:
    lake.recover(table)
    deleted_counts = table.partition_sizes(
        lookup_join(lake.read(table), ids, ["user_id"], "semi")
    )
    if deleted_counts:
        partitions = list(deleted_counts)
        stored_table = lake.as_stored(table, partitions)
        remaining = lookup_join(
            lake.read_partitions(stored_table, partitions), ids, ["user_id"], "anti"
        )
        lake.replace_partitions(stored_table, partitions, remaining)
    return deleted_counts
