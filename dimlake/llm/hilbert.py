"""Hilbert curve sharding, which enables file skipping for filters on any of several columns."""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from dimlake.llm.columns import Carried
from dimlake.llm.totals import with_preceding_totals
from dimlake.operators.keys import with_sequential_key
from dimlake.workspace import Scratch, run_concurrently

_MAX_BITS = 12


def assign_hilbert_shards(
    df: DataFrame,
    dimensions: Sequence[str],
    n_shards: int,
    bits: int = 8,
    key: str = "doc_id",
) -> DataFrame:
    """Add ``curve_index``, ``shard`` and ``slot``, the row's zero-based position in its shard.

    Each dimension is quantized into ``2 ** bits`` cells by exact quantiles, which preserves order
    regardless of type or skew. Rows are sorted by their cell's Hilbert index and split into shards
    whose row counts differ by at most one. A large cell can span multiple tasks and shards.

    Nulls map to a dimension's first cell, and empty and long strings sort normally. Ties are
    broken by ``key``, nulls first, and duplicate rows get adjacent positions. With fewer rows than
    shards, some shards are empty, and empty input yields empty output. Other columns pass through,
    but result columns replace those of the same name.
    """
    if n_shards < 1:
        raise ValueError("n_shards must be at least 1")
    if not 1 <= bits <= _MAX_BITS or not 1 <= len(dimensions) * bits <= 63:
        raise ValueError(
            f"need 1 to {_MAX_BITS} bits a dimension, and 1 to 63 bits in all"
        )

    passthrough = Carried(df)
    axes = [f"axis{i}" for i in range(len(dimensions))]
    points = passthrough.frame.withColumns(
        {a: passthrough[name] for a, name in zip(axes, dimensions)}
    )
    cells = run_concurrently(
        df.sparkSession, *(partial(_quantile_cell, points, a, bits) for a in axes)
    )
    indexed = with_curve_index(points.withColumns(dict(zip(axes, cells))), axes, bits)

    ranked = with_sequential_key(
        indexed, "rank", [F.col("curve_index"), passthrough[key]], first=0
    )
    n_rows = max(ranked.count(), 1)
    shard = F.expr(f"rank * {n_shards} div {n_rows}")
    first_rank = F.expr(f"(shard * {n_rows}L + {n_shards - 1}) div {n_shards}")
    sharded = ranked.withColumn("shard", shard.cast("int"))
    sharded = sharded.withColumn("slot", F.col("rank") - first_rank)
    return passthrough.restore(sharded, "curve_index", "shard", "slot")


def write_shards(sharded: DataFrame, path: str, rows_per_file: int = 1_000_000) -> None:
    """Write the result of :func:`assign_hilbert_shards` to a new directory, partitioned by shard.

    Each file covers a contiguous curve range, keeping Parquet statistics tight in all dimensions.
    """
    ordered = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.option("maxRecordsPerFile", rows_per_file).partitionBy(
        "shard"
    ).parquet(path)


def with_curve_index(cells: DataFrame, axes: Sequence[str], bits: int) -> DataFrame:
    """Replace integer coordinates below ``2 ** bits`` with their Hilbert ``curve_index``.

    Follows Skilling, "Programming the Hilbert curve" (2004): undo each level's rotations and
    reflections from the coarsest down, interleave the bits, and decode them as a Gray code.
    """
    first_axis = F.col(axes[0])
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            is_reflected = F.getbit(axis, F.lit(level)) == 1
            swap_mask = first_axis.bitwiseXOR(F.col(axis)).bitwiseAND(low_mask)
            updates = {
                axis: F.col(axis).bitwiseXOR(
                    F.when(is_reflected, 0).otherwise(swap_mask)
                )
            }
            updates[axes[0]] = first_axis.bitwiseXOR(
                F.when(is_reflected, low_mask).otherwise(swap_mask)
            )
            cells = cells.withColumns(updates)

    shifted_bits = (
        F.shiftleft(F.getbit(axis, F.lit(level)).cast("long"), level * len(axes) + i)
        for level in range(bits)
        for i, axis in enumerate(reversed(axes))
    )
    indexed = cells.withColumn(
        "curve_index", reduce(lambda a, b: a.bitwiseOR(b), shifted_bits)
    )
    index = F.col("curve_index")
    for shift in (1, 2, 4, 8, 16, 32):
        indexed = indexed.withColumn(
            "curve_index", index.bitwiseXOR(F.shiftright(index, shift))
        )
    return indexed.drop(*axes)


def _quantile_cell(points: DataFrame, axis: str, bits: int) -> Column:
    """Build an expression that maps each value to the quantile cell containing its midrank."""
    value = F.col(axis)
    counts = points.filter(value.isNotNull()).groupBy(axis).agg(F.count("*").alias("n"))
    with Scratch(points.sparkSession) as scratch:
        ranked = with_preceding_totals(counts, [axis], scratch, before=F.col("n"))
        quantile = (F.col("before") + F.col("n") / 2) / ranked.agg(F.sum("n")).scalar()
        cells = ranked.groupBy(
            F.floor(quantile * (1 << bits)).cast("int").alias("cell")
        )
        # Collects at most 2 ** bits rows. Casting to string lets any type round-trip unchanged.
        bounds = sorted(cells.agg(F.min(axis).cast("string").alias("lowest")).collect())
    if not bounds:
        # Always 0. Spark would inline a literal into each level of the curve, at exponential cost.
        return F.least(F.spark_partition_id(), F.lit(0))

    lower_bounds = F.lit([row.lowest for row in bounds]).cast(
        ArrayType(points.schema[axis].dataType)
    )
    bound_index = F.aggregate(
        F.lit([1 << level for level in reversed(range(bits))]),
        F.lit(0),
        lambda i, step: F.when(
            F.get(lower_bounds, i + step) <= value, i + step
        ).otherwise(i),
    )
    return F.lit([row.cell for row in bounds])[bound_index]
