import random
import zlib
from collections import Counter, defaultdict
from datetime import date
from itertools import pairwise, product

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from dimlake.llm.hilbert import assign_hilbert_shards, with_curve_index, write_shards
from dimlake.llm.queries import curve_shards
from tests.llm.support import collect_by_id, read_corpus_rows
from tests.support import NON_DEFAULT_CONF, to_multiset, frame, settings


def assert_balanced_contiguous_shards(rows, n_shards):
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    sizes = [len(slots_by_shard[shard]) for shard in range(n_shards)]
    assert sum(sizes) == len(rows) and max(sizes) - min(sizes) <= 1
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    curve_indices = [
        row.curve_index for row in sorted(rows, key=lambda row: (row.shard, row.slot))
    ]
    assert curve_indices == sorted(curve_indices)


@pytest.mark.parametrize(("n_axes", "bits"), [(1, 4), (2, 1), (2, 4), (3, 3), (4, 2)])
def test_curve_visits_every_cell_once_in_unit_steps(spark, n_axes, bits):
    axes = [f"a{i}" for i in range(n_axes)]
    grid = frame(
        spark,
        ", ".join(f"{a} int" for a in axes),
        product(range(2**bits), repeat=n_axes),
    )
    indexed_df = with_curve_index(grid.withColumn("cell", F.array(*axes)), axes, bits)
    rows = indexed_df.orderBy("curve_index").collect()
    assert [row.curve_index for row in rows] == list(range(2 ** (bits * n_axes)))
    for previous, current in pairwise(rows):
        assert sum(abs(a - b) for a, b in zip(previous.cell, current.cell)) == 1


def test_shards_are_balanced_with_nulls_ties_and_duplicates(spark):
    rows = [(7, "hot", 1.5, date(2024, 1, 1), "x")] * 60 + [(None,) * 5] * 3
    rows += [
        (i, "aé"[i % 2] * i, float(i), date(2024, 1, 1 + i % 28), "y")
        for i in range(38)
    ]
    rows += [(99, "z" * 100_000, float("inf"), None, "z")]
    df = frame(
        spark, "doc_id long, name string, size double, day date, rank string", rows
    )
    conflicting_df = df.withColumn("shard", F.lit("old"))
    with settings(spark, NON_DEFAULT_CONF):
        sharded_df = assign_hilbert_shards(conflicting_df, ["name", "size", "day"], 8)
        assert_balanced_contiguous_shards(sharded_df.collect(), 8)
        assert to_multiset(sharded_df, *df.columns) == Counter(rows)


@pytest.mark.parametrize("n_rows", [0, 3])
def test_fewer_rows_than_shards(spark, n_rows):
    df = frame(spark, "doc_id long, size int", [(i, None) for i in range(n_rows)])
    actual = assign_hilbert_shards(df, ["size"], 8).collect()
    assert len(actual) == n_rows
    assert_balanced_contiguous_shards(actual, 8)


def test_layout_supports_data_skipping_on_both_skewed_dimensions(spark, tmp_path):
    rng = random.Random(0)
    rows = [(i, rng.paretovariate(1), rng.paretovariate(1)) for i in range(6400)]
    df = frame(spark, "doc_id long, x double, y double", rows)
    write_shards(
        assign_hilbert_shards(df, ["x", "y"], 4),
        str(tmp_path / "out"),
        rows_per_file=100,
    )
    row_groups = [
        pq.read_metadata(file).row_group(0) for file in tmp_path.rglob("*.parquet")
    ]
    for column in (1, 2):
        column_stats = [row_group.column(column).statistics for row_group in row_groups]
        assert (
            sum(stats.min <= 1.45 <= stats.max for stats in column_stats)
            < len(row_groups) / 4
        )


def test_rejects_invalid_settings(spark):
    for dimensions, n_shards, bits in (([], 8, 8), (["id"], 0, 8), (["id"] * 8, 8, 8)):
        with pytest.raises(ValueError):
            assign_hilbert_shards(spark.range(1), dimensions, n_shards, bits, key="id")


def test_query_shards_all_documents_deterministically_across_configs(spark, corpus_dir):
    actual = collect_by_id(curve_shards(spark, corpus_dir))
    assert_balanced_contiguous_shards(list(actual.values()), 8)
    texts = {
        doc["doc_id"]: doc["text"].encode()
        for doc in read_corpus_rows(corpus_dir, "documents")
    }
    expected = {
        doc_id: (len(text) + 1, zlib.crc32(text), "rows")
        for doc_id, text in texts.items()
    }
    assert {doc_id: row[1:4] for doc_id, row in actual.items()} == expected
    with settings(spark, NON_DEFAULT_CONF):
        assert collect_by_id(curve_shards(spark, corpus_dir)) == actual
