"""Row filtering, deduplication, ranking and sorting."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def ascending(*columns: str) -> list[Column]:
    """Return sort expressions in the library's standard order: ascending, nulls last."""
    return [F.col(name).asc_nulls_last() for name in columns]


def sort_key(*values: Column) -> Column:
    """Build a composite sort key struct, nulls last, for ``min_by`` and ``max_by``."""
    return F.struct(*(part for value in values for part in (value.isNull(), value)))


def has_keys(*keys: str) -> Column:
    """Return a predicate that is true when all key columns are non-null."""
    return reduce(
        lambda left, right: left & right, (F.col(key).isNotNull() for key in keys)
    )


def drop_null_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Drop the rows in which any key column is null."""
    return df.filter(has_keys(*keys))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames with the same column names, keeping duplicates."""
    return reduce(lambda left, right: left.unionByName(right), dfs)


def distinct_rows(df: DataFrame, *columns: str | Column) -> DataFrame:
    """Select the given columns and deduplicate; nulls compare equal."""
    return df.select(*columns).distinct()


def group_max(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Return the maximum of ``column`` for each key, ignoring nulls."""
    return df.groupBy(*keys).agg(F.max(column).alias(column))


def rows_at_group_max(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Return the distinct rows with the maximum ``column`` for each key, including ties.

    Rows with a null key or value are dropped. The maximum is pre-aggregated by all other columns
    before the shuffle, so the window ranks only their distinct combinations rather than every row.
    """
    group_cols = [name for name in df.columns if name != column]
    aggregated = group_max(drop_null_keys(df, *keys, column), group_cols, column)
    rank = F.rank().over(Window.partitionBy(*keys).orderBy(F.desc(column)))
    return (
        aggregated.withColumn("_rank", rank)
        .filter(F.col("_rank") == 1)
        .select(*df.columns)
    )


def top_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    k: int,
    position_col: str = "position",
) -> DataFrame:
    """Return the top ``k`` rows per key by ``order_by``, numbered from 1 in ``position_col``.

    For ``k`` up to ``spark.sql.optimizer.windowGroupLimitThreshold`` (1,000), Spark also applies
    the limit before the shuffle, so each task shuffles at most ``k`` rows of a hot key.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(position_col, row_number).filter(F.col(position_col) <= k)


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    recency_cols: Sequence[str],
    ties: Sequence[str] = (),
) -> DataFrame:
    """Keep the latest row per key by ``recency_cols``, then the smallest ``ties``, nulls last."""
    order_by = [*(F.desc_nulls_last(name) for name in recency_cols), *ascending(*ties)]
    return top_per_key(df, keys, order_by, 1, "_position").drop("_position")


def sort_by_key(df: DataFrame, *keys: str) -> DataFrame:
    """Sort globally by ``keys``, using the remaining columns as tiebreakers."""
    return df.orderBy(*_total_order(df, keys))


def preview_rows(df: DataFrame, keys: Sequence[str], n: int = 20) -> DataFrame:
    """Return the first ``n`` rows in key order with their ``position``, deterministically.

    Each task keeps only its own top ``n`` rows, which avoids a full sort.
    """
    order_by = _total_order(df, keys)
    position = F.row_number().over(Window.orderBy(*order_by))
    return (
        df.orderBy(*order_by).limit(n).select(position.alias("position"), *df.columns)
    )


def _total_order(df: DataFrame, keys: Sequence[str]) -> list[Column]:
    return ascending(*keys, *(name for name in df.columns if name not in keys))
