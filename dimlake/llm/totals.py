"""Compute prefix sums over sorted rows without processing an entire group in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from dimlake.operators.joins import lookup_join
from dimlake.workspace import Scratch


def with_preceding_totals(
    df: DataFrame,
    order_by: Sequence[Column | str],
    scratch: Scratch,
    group_keys: Sequence[str] = (),
    **measures: Column,
) -> DataFrame:
    """Add the exclusive prefix sum of each named measure over rows with the same ``group_keys``.

    Rows are range-partitioned by sort order, so a large group spans many tasks. Each partition is
    summed independently and offset by the totals of the preceding partitions. Keys must not be null.
    """
    partitioned = df.withColumns(measures).repartitionByRange(*group_keys, *order_by)
    partitioned = scratch.materialize(
        partitioned.withColumn("_range", F.spark_partition_id())
    )
    keys = [*group_keys, "_range"]

    # One row per group and range, so a group has at most one row per shuffle partition.
    subtotals = partitioned.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in measures)
    )
    group_window = Window.partitionBy(*group_keys).orderBy("_range")
    offsets = subtotals.select(
        *keys, *(_before(name, group_window).alias(f"_{name}") for name in measures)
    )

    partition_window = Window.partitionBy(*keys).orderBy(*order_by)
    totals = (
        (F.col(f"_{name}") + _before(name, partition_window)).alias(name)
        for name in measures
    )
    if group_keys:
        with_offsets = lookup_join(
            partitioned, scratch.materialize(offsets), keys, "inner"
        )
    else:
        with_offsets = partitioned.join(F.broadcast(offsets), keys)
    return with_offsets.select(*df.columns, *totals)


def _before(column: str, window: WindowSpec) -> Column:
    return F.zeroifnull(
        F.sum(column).over(window.rowsBetween(Window.unboundedPreceding, -1))
    )
