"""Skew-tolerant equi-joins."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from dimlake.operators.selection import has_keys, drop_null_keys
from dimlake.operators.sizing import fits_broadcast, disable_broadcast
from dimlake.workspace import materialize, run_concurrently, get_shuffle_partitions

_SAMPLE_FRACTION = 0.01
_FILTERING_JOINS = ("semi", "anti")

# Salt buckets can hash to the same task, so each is sized to a fraction of a task's input.
_SALT_BUCKETS_PER_TASK = 8

# The default JSON timestamp formats would truncate microseconds.
_LOSSLESS_TIMESTAMP_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    many_matches: bool = False,
    spread_by: str | None = None,
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """Join ``rows`` to ``lookup`` on key columns of the same name and type; null keys never match.

    The lookup is broadcast if it is small enough. Otherwise hot keys are detected by sampling and
    both sides are shuffled. Each hot key is salted into a number of buckets proportional to its
    frequency, and only that key's lookup rows are replicated to each bucket. Sampling affects
    partitioning only, never the result.

    Args:
        how: "left", "inner", "semi" or "anti".
        many_matches: Set if ``lookup`` may also be skewed, to salt that side too.
        spread_by: Column hashed into the salt, which should vary within a key. Defaults to the
            first non-key column.
        sample_from: A cheaper DataFrame with the same keys to sample instead of ``rows``.
    """
    if how not in ("left", "inner", *_FILTERING_JOINS):
        raise ValueError(f"unsupported join type: {how}")
    keys = list(keys)
    row_types = dict(rows.dtypes)
    lookup_types = dict(lookup.dtypes)
    if any(row_types[key] != lookup_types[key] for key in keys):
        raise TypeError(
            f"the key columns {keys} must have the same types on both sides"
        )
    if fits_broadcast(lookup):
        return rows.join(F.broadcast(lookup), keys, how)

    lookup = drop_null_keys(lookup, *keys)
    sample_source = rows if sample_from is None else sample_from
    if how in _FILTERING_JOINS:
        lookup = lookup.select(*keys).distinct()
    elif many_matches and (lookup_hot_keys := _HotKeys(lookup, keys)):
        salted = lookup_hot_keys.split(lookup, "_part").withColumn(
            "_found", F.lit(True)
        )
        replicated = lookup_hot_keys.copied(rows, "_part", flag="_is_copy")
        sample_source = lookup_hot_keys.copied(sample_source, "_part")
        joined = _salted_join(
            replicated, salted, [*keys, "_part"], how, spread_by, sample_source
        )
        # A hot lookup key always has a match, so drop replicas that landed in an empty bucket.
        result = joined.filter(F.col("_found") | ~F.col("_is_copy"))
        return result.drop("_part", "_is_copy", "_found")
    return _salted_join(rows, lookup, keys, how, spread_by, sample_source)


def join_lookups(
    rows: DataFrame, lookups: Sequence[DataFrame], *, stored: bool = False
) -> DataFrame:
    """Left-join each lookup in order on its first column, without recomputing any input.

    Args:
        stored: Set if ``rows`` is read directly from a table that has all the join keys. Hot keys
            are then sampled from that table, which avoids materializing before each shuffle join.
    """
    options = {"spread_by": rows.columns[0], "sample_from": rows if stored else None}
    for lookup in run_concurrently(
        rows.sparkSession, *(partial(materialize, df) for df in lookups)
    ):
        # A shuffle join samples its input for hot keys, which must not recompute earlier joins.
        rows = rows if stored or fits_broadcast(lookup) else materialize(rows)
        rows = lookup_join(rows, lookup, lookup.columns[:1], **options)
    return rows


class RepeatedLookup:
    """An inner :func:`lookup_join` of a fixed DataFrame to a different lookup in each iteration.

    If a lookup is too large to broadcast, the rows are salted, shuffled, sorted and cached once,
    so later joins shuffle only the lookup. Use as a context manager to unpersist the cache on exit.
    """

    def __init__(self, rows: DataFrame, keys: Sequence[str]):
        self._rows = rows
        self._keys = list(keys)
        self._hot: _HotKeys | None = None
        self._placed: DataFrame | None = None

    def __enter__(self) -> "RepeatedLookup":
        return self

    def __exit__(self, *error: object) -> None:
        if self._placed is not None:
            self._placed.unpersist()

    def join(self, lookup: DataFrame) -> DataFrame:
        if fits_broadcast(lookup):
            return self._rows.join(F.broadcast(lookup), self._keys)
        keys = [*self._keys, "_salt"]
        num_tasks = get_shuffle_partitions(lookup.sparkSession)
        if self._placed is None:
            self._hot = _HotKeys(self._rows, self._keys)
            salted = self._hot.split(self._rows, "_salt")
            self._placed = (
                salted.repartition(num_tasks, *keys)
                .sortWithinPartitions(*keys)
                .persist()
            )
        replicated = disable_broadcast(self._hot.copied(lookup, "_salt"))
        return self._placed.join(replicated, keys).drop("_salt")


def split_by_keys(
    rows: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into those whose keys may appear in ``batch`` and the rest, without a shuffle.

    If the batch is too large to broadcast, every row is a candidate. Null keys compare equal.
    """
    key_hashes = batch.select(F.xxhash64(*keys).alias("_mark"))
    if not fits_broadcast(batch.select(*keys)):
        return rows, rows.limit(0)
    condition = F.xxhash64(*keys) == F.col("_mark")
    matched, unmatched = (
        rows.join(F.broadcast(key_hashes), condition, how) for how in ("semi", "anti")
    )
    return matched, unmatched


def anti_join_keys(aggregated: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Anti-join an aggregation to ``keys_df`` on all its columns, using null-safe equality.

    Implemented as a left join and a filter: Spark may push an anti join below the aggregation,
    shuffling a hot key's rows before they are aggregated, but does not push down an outer join.
    """
    excluded = keys_df.toDF(*(f"_{name}" for name in keys_df.columns)).withColumn(
        "_known", F.lit(True)
    )
    condition = [F.col(name).eqNullSafe(F.col(f"_{name}")) for name in keys_df.columns]
    return (
        aggregated.join(excluded, condition, "left")
        .filter(F.isnull("_known"))
        .drop(*excluded.columns)
    )


def _salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: list[str],
    how: str,
    spread_by: str | None,
    sample_source: DataFrame,
) -> DataFrame:
    hot_keys = _HotKeys(sample_source, keys)
    # A hash as the leading join key lets the sorts compare integers rather than similar strings.
    salted, replicated = (
        side.withColumn("_hash", F.xxhash64(*keys, "_salt"))
        for side in (
            hot_keys.split(rows, "_salt", spread_by),
            hot_keys.copied(lookup, "_salt"),
        )
    )
    # An inner join could also broadcast the left side, whose size estimate ignores any explode.
    replicated = (
        replicated.hint("merge") if how == "inner" else disable_broadcast(replicated)
    )
    return salted.join(replicated, ["_hash", "_salt", *keys], how).drop(
        "_hash", "_salt"
    )


def _to_literal_df(df: DataFrame) -> DataFrame | None:
    """Inline a small DataFrame as a plan literal, avoiding Python workers; return None if empty."""
    json_rows = [
        text
        for (text,) in df.select(
            F.to_json(F.struct("*"), _LOSSLESS_TIMESTAMP_OPTIONS)
        ).collect()
    ]
    if not json_rows:
        return None
    literal = F.from_json(
        F.lit(f"[{','.join(json_rows)}]"),
        ArrayType(df.schema),
        _LOSSLESS_TIMESTAMP_OPTIONS,
    )
    return df.sparkSession.range(1, numPartitions=1).select(F.inline(literal))


class _HotKeys:
    """Keys with more than half an average task's rows, and the number of salt buckets for each.

    There are at most two per shuffle partition, so they are safe to collect and broadcast.
    Collecting them ensures that both sides of a join, and every retry, use the same list.
    """

    def __init__(self, df: DataFrame, keys: list[str]):
        spark = df.sparkSession
        sample = df.select(*keys).sample(_SAMPLE_FRACTION, seed=0)
        counts = sample.groupBy(*keys).agg(F.count("*").alias("_rows"))
        fraction = F.col("_rows") / counts.agg(F.sum("_rows")).scalar()
        num_buckets = F.least(
            F.ceil(fraction * _SALT_BUCKETS_PER_TASK * get_shuffle_partitions(spark)),
            F.col("_rows"),
        )
        bucket_counts = counts.select(
            *keys, F.when(has_keys(*keys), num_buckets).cast("int").alias("_pieces")
        )

        self._keys = keys
        self._table = _to_literal_df(
            bucket_counts.filter(F.col("_pieces") > _SALT_BUCKETS_PER_TASK / 2)
        )

    def __bool__(self) -> bool:
        return self._table is not None

    def split(
        self, rows: DataFrame, salt_col: str, spread_by: str | None = None
    ) -> DataFrame:
        """Assign each row to one of its key's salt buckets; null keys get an arbitrary salt."""
        non_key_cols = [name for name in rows.columns if name not in self._keys]
        # The source partition id spreads even identical rows and, unlike rand(), is retry-safe.
        row_hash = F.hash(
            F.spark_partition_id(), *([spread_by] if spread_by else non_key_cols[:1])
        )
        bucket = F.when(
            has_keys(*self._keys), F.pmod(row_hash, F.col("_pieces"))
        ).otherwise(row_hash)
        return self._with_pieces(rows).select(*rows.columns, bucket.alias(salt_col))

    def copied(
        self, rows: DataFrame, salt_col: str, flag: str | None = None
    ) -> DataFrame:
        """Replicate each row to all of its key's salt buckets; ``flag`` marks replicated rows."""
        new_cols: list[Column] = [
            F.explode(F.sequence(F.lit(0), F.col("_pieces") - 1)).alias(salt_col)
        ]
        if flag:
            new_cols.append((F.col("_pieces") > 1).alias(flag))
        return self._with_pieces(rows).select(*rows.columns, *new_cols)

    def _with_pieces(self, rows: DataFrame) -> DataFrame:
        if self._table is None:
            return rows.withColumn("_pieces", F.lit(1))
        return rows.join(F.broadcast(self._table), self._keys, "left").fillna(
            1, ["_pieces"]
        )
