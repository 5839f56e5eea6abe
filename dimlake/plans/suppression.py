"""Suppression list that keeps erased users from being reloaded from events still in the feeds.

The lake stores only a SHA-256 digest of each erased id. Anyone who knows an id can check whether it
is listed, as later loads must, but no file contains the raw id.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimlake.operators.joins import lookup_join
from dimlake.sources.lake import Lake
from dimlake.sources.layout import Table

ERASED_USERS = Table("erased_users", "user_digest binary", key=("user_digest",))


def record_erased_users(lake: Lake, users: DataFrame) -> None:
    """Add the ``user_id`` digests to the suppression list, so that later loads exclude them."""
    lake.recover(ERASED_USERS)
    lake.write(ERASED_USERS, _with_digest(drop_erased_users(lake, users)), "append")


def drop_erased_users(
    lake: Lake, df: DataFrame, condition: Column | None = None
) -> DataFrame:
    """Drop rows whose ``user_id`` is on this lake's suppression list.

    Args:
        condition: Check only the rows that satisfy this predicate; all other rows are kept.
    """
    if not lake.exists(ERASED_USERS):
        return df
    hashed = _with_digest(df)
    if condition is not None:
        hashed = hashed.withColumn(
            "user_digest", F.when(condition, F.col("user_digest"))
        )
    remaining = lookup_join(hashed, lake.read(ERASED_USERS), ["user_digest"], "anti")
    return remaining.select(*df.columns)


def _with_digest(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "user_digest", F.unhex(F.sha2(F.col("user_id").cast("string"), 256))
    )
