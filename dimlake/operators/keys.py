"""Surrogate key generation."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dimlake.workspace import materialize


def with_unique_key(
    df: DataFrame, key_col: str, first: int = 1, *, fill: bool = False
) -> DataFrame:
    """Prepend a unique, non-consecutive 64-bit key of at least ``first``, without a shuffle.

    Keys increase within each partition. A task retry can assign them to different rows, so add
    the key as the last step before a write, never before a shuffle.

    Args:
        fill: Only fill nulls in an existing key column, whose keys must be less than ``first``.
    """
    key = F.monotonically_increasing_id() + first
    if fill:
        return df.withColumn(key_col, F.coalesce(key_col, key))
    return df.select(key.alias(key_col), "*")


def with_sequential_key(
    df: DataFrame, key_col: str, order_by: Sequence[Column], first: int = 1
) -> DataFrame:
    """Prepend a consecutive key that follows ``order_by``, starting at ``first``.

    Rows are range-partitioned, numbered within each partition and offset by the sizes of preceding
    partitions. If ``order_by`` covers all columns, the result is independent of input partitioning.
    """
    # The source partition id is the last range column, so long runs of equal rows are split too.
    sorted_df = (
        df.withColumn("_source", F.spark_partition_id())
        .repartitionByRange(*order_by, "_source")
        .sortWithinPartitions(*order_by)
    )
    numbered = materialize(
        sorted_df.select(
            *df.columns,
            F.spark_partition_id().alias("_task"),
            F.monotonically_increasing_id().alias("_serial"),
        )
    )
    # One row per shuffle partition: bounded by config, so safe for a global window and a broadcast.
    stats = numbered.groupBy("_task").agg(
        F.count("*").alias("size"), F.min("_serial").alias("start")
    )
    rows_before = F.sum("size").over(Window.orderBy("_task")) - F.col("size")
    offsets = stats.select(
        "_task", (rows_before - F.col("start") + first).alias("_shift")
    )
    return numbered.join(F.broadcast(offsets), "_task").select(
        (F.col("_serial") + F.col("_shift")).alias(key_col), *df.columns
    )
