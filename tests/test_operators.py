import random
import re
from collections import Counter
from itertools import groupby

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from dimlake.operators import selection
from dimlake.operators.adhoc import run_sql
from dimlake.operators.cleaning import blanks_to_null, trim_strings
from dimlake.operators.joins import join_lookups, lookup_join
from dimlake.operators.keys import with_sequential_key
from dimlake.workspace import materialize
from tests.support import (
    NO_BROADCAST,
    NON_DEFAULT_CONF,
    to_multiset,
    frame,
    physical_plan,
    settings,
    values,
)

NO_AQE_OR_BROADCAST = {**NO_BROADCAST, "spark.sql.adaptive.enabled": "false"}


def make_skewed_df(spark, num_rows, value_col, hot_key):
    """Build a 32-partition DataFrame where 1/3 of the keys are the hot key and 1/9 are null."""
    row_id = F.col("id")
    key = F.when(row_id % 3 == 0, hot_key).when(row_id % 9 != 1, row_id)
    return spark.range(0, num_rows, 1, 32).select(
        key.alias("key"), row_id.alias(value_col)
    )


def largest_task_share(df):
    partition_sizes = Counter(values(df, F.spark_partition_id()))
    return max(partition_sizes.values()) / partition_sizes.total()


def test_cleaning_affects_only_string_columns(spark):
    df = frame(spark, "`a.b` string, n int", [(" x\t", 1), ("  ", 2)])
    assert to_multiset(trim_strings(df)) == Counter([("x\t", 1), ("", 2)])
    assert to_multiset(blanks_to_null(df)) == Counter([(" x\t", 1), (None, 2)])


def test_rows_at_group_max_keeps_distinct_ties_and_drops_nulls(spark):
    data = [
        (1, 5, "a"),
        (1, 5, "a"),
        (1, 5, None),
        (1, 4, "b"),
        (2, None, "c"),
        (None, 9, "d"),
    ]
    latest = selection.rows_at_group_max(
        frame(spark, "k int, t int, v string", data), ["k"], "t"
    )
    assert to_multiset(latest) == Counter([(1, 5, "a"), (1, 5, None)])


def test_latest_per_key_sorts_nulls_last_and_limits_before_shuffle(spark):
    data = [(1, None, "a"), (1, 0, None), (1, 0, "z"), (2, None, None)]
    df = frame(spark, "k int, t int, v string", data)
    latest = selection.latest_per_key(df, ["k"], ["t"], ["v"])
    assert to_multiset(latest) == Counter([(1, 0, "z"), (2, None, None)])
    assert "row_number(), 1, Partial" in physical_plan(latest)


def test_preview_and_sort_order_by_code_point_with_nulls_last(spark):
    df = frame(spark, "v int, k string", [(1, None), (1, "a"), (None, "B"), (2, "B")])
    assert values(selection.sort_by_key(df, "k"), "k") == ["B", "B", "a", None]
    assert to_multiset(selection.preview_rows(df, ["k"], 2)) == Counter(
        [(1, 2, "B"), (2, None, "B")]
    )


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
@pytest.mark.parametrize(
    "hot_in_lookup", [5, -1], ids=["hot-in-both", "hot-key-missing"]
)
def test_lookup_join_matches_standard_join(spark, either_join, how, hot_in_lookup):
    df = make_skewed_df(spark, 3000, "a", 5)
    lookup = make_skewed_df(spark, 1800, "b", hot_in_lookup)
    checksum_exprs = [F.count("*"), F.sum(F.hash(F.to_json(F.struct("*"))))]
    joined = lookup_join(df, lookup, ["key"], how, many_matches=True)
    assert to_multiset(joined.agg(*checksum_exprs)) == to_multiset(
        df.join(lookup, "key", how).agg(*checksum_exprs)
    )


def test_lookup_join_distributes_hot_and_null_keys_across_partitions(spark):
    skewed_df = make_skewed_df(spark, 90_000, "a", 5)
    unique_df = spark.range(90_000).toDF("key")
    with settings(spark, NO_AQE_OR_BROADCAST):
        assert largest_task_share(skewed_df.join(unique_df, "key", "left")) > 1 / 3
        assert largest_task_share(lookup_join(skewed_df, unique_df, ["key"])) < 1 / 4
        assert (
            largest_task_share(lookup_join(skewed_df.coalesce(1), unique_df, ["key"]))
            < 1 / 4
        )
        assert (
            largest_task_share(
                lookup_join(unique_df, skewed_df, ["key"], many_matches=True)
            )
            < 1 / 4
        )


def test_join_lookups_handles_skew_in_second_join_on_materialized_input(spark):
    df = materialize(make_skewed_df(spark, 90_000, "a", 5).select("a", "key"))
    lookups = [spark.range(90_000).toDF(name) for name in df.columns]
    with settings(spark, NO_AQE_OR_BROADCAST):
        joined = join_lookups(df, lookups, stored=True)
        assert joined.count() == 90_000
        assert largest_task_share(joined) < 1 / 4


def test_lookup_join_detects_hot_composite_key_with_mixed_types(spark):
    key_exprs = {
        "text": r"""concat('"ß\\\n', key)""",
        "bytes": "unhex(concat('ff', sha(string(key))))",
        "instant": "timestamp_micros(1730622600000000 + key)",
        "time": "timestamp_ntz'2024-03-10 02:30:00' + key * interval 1 microsecond",
        "ratio": "key / 7d",
        "large": "key + 4611686018427387904",
    }
    key_cols = [F.expr(expr).alias(name) for name, expr in key_exprs.items()]
    with settings(
        spark,
        {**NO_AQE_OR_BROADCAST, "spark.sql.session.timeZone": "America/Los_Angeles"},
    ):
        skewed_df = make_skewed_df(spark, 90_000, "a", 5)
        unique_df = spark.range(90_000).toDF("key")
        joined = lookup_join(
            skewed_df.select("a", *key_cols),
            unique_df.select(*key_cols),
            list(key_exprs),
            "inner",
        )
        assert joined.count() == 80_000
        assert largest_task_share(joined) < 1 / 4


@pytest.mark.parametrize(
    ("limit", "strategy"), [("10m", "BroadcastHashJoin"), ("200k", "SortMergeJoin")]
)
def test_lookup_is_broadcast_only_within_size_threshold(spark, limit, strategy):
    df = spark.range(1000)
    lookup = spark.range(0, 200_000, 2)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": limit}):
        joined = lookup_join(df, lookup, ["id"], "anti")
        assert re.search(r"\w+Join", physical_plan(joined)).group() == strategy
        assert joined.count() == 500


def test_exploded_input_is_not_broadcast_when_lookup_is_large(spark):
    df = spark.range(10).select(
        "id", F.explode(F.sequence(F.lit(1), F.lit(999))).alias("key")
    )
    lookup = spark.range(100_000).select(F.col("id").cast("int").alias("key"))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "64k"}):
        joined = lookup_join(df, lookup, ["key"], "inner")
        assert "SortMergeJoin" in physical_plan(joined)
        assert joined.count() == 9990


def test_lookup_with_underestimated_size_is_not_broadcast(spark):
    lookup = materialize(spark.range(300_000).withColumn("title", F.lit("la " * 400)))
    df = spark.range(10_000_000)
    assert "BroadcastHashJoin" in physical_plan(df.join(lookup, "id", "left"))
    assert "BroadcastHashJoin" not in physical_plan(lookup_join(df, lookup, ["id"]))


def test_lookup_join_rejects_full_join_and_mismatched_key_types(spark):
    with pytest.raises(ValueError):
        lookup_join(spark.range(1), spark.range(1), ["id"], "full")
    with pytest.raises(TypeError):
        lookup_join(spark.range(1), frame(spark, "id int", []), ["id"])


@pytest.mark.parametrize("tasks", [1, 7])
def test_sequential_keys_have_no_gaps_regardless_of_partitioning(spark, tasks):
    data = [*range(200), *[50] * 300, None, None]
    df = frame(
        spark, "v int", [(v,) for v in random.Random(tasks).sample(data, len(data))]
    )
    with settings(spark, NON_DEFAULT_CONF):
        keyed_df = with_sequential_key(
            df.repartition(tasks), "n", selection.ascending("v"), 10
        )
        assert to_multiset(keyed_df) == Counter(
            enumerate([*sorted(data[:-2]), None, None], 10)
        )


def collect_ordered(df, column):
    return values(df.orderBy("k", "t"), column)


def test_run_sql_result_is_unaffected_by_later_view_bindings(spark):
    query = "WITH t AS (SELECT * FROM stage) SELECT '{x}', count(*) FROM t GROUP BY 1"
    first = run_sql(spark.range(3), query)
    second = run_sql(spark.range(5), query)
    assert (to_multiset(first), to_multiset(second)) == (
        Counter([("{x}", 3)]),
        Counter([("{x}", 5)]),
    )
    assert not spark.catalog.tableExists("stage")


def test_run_sql_restores_shadowed_view_on_failure(spark):
    spark.range(2).createOrReplaceTempView("mine")
    with pytest.raises(AnalysisException):
        run_sql(spark.range(9), "SELECT nothing FROM mine", "mine")
    assert spark.table("mine").count() == 2


def test_run_sql_keeps_input_cached(spark):
    cached_df = spark.range(4).cache()
    run_sql(cached_df, "SELECT * FROM stage")
    assert cached_df.storageLevel.useMemory
    cached_df.unpersist()
