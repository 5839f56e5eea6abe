import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, strategies
from hypothesis import settings as examples
from pyspark.sql import functions as F

from dimlake.llm import exact_duplicates, golomb
from dimlake.llm.exact_duplicates import find_exact_duplicates
from dimlake.llm.inbox import Inbox
from dimlake.llm.queries import exact_duplicate_groups
from tests.llm.support import (
    collect_by_id,
    documents,
    prose,
    sha256,
    run_reference_sql,
    split_words,
)
from tests.support import NON_DEFAULT_CONF, assert_same_table, to_multiset, settings


def edge_case_texts():
    rng = random.Random(0)
    texts = ["".join(rng.choices("abé \n\v\u00a0", k=k % 8)) for k in range(900)]
    long_text = prose(150_000, 1)
    return (
        texts
        + ["hot copy"] * 450
        + [None, long_text, long_text + "\n", long_text + "!"]
    )


def assert_matches_brute_force(spark, texts, **options):
    groups, expected = defaultdict(list), {}
    for doc_id, text in enumerate(texts):
        groups["".join(split_words(text))].append((-len(text or ""), doc_id))
    for normalized, group in groups.items():
        keep_id = min(group)[1]
        expected |= {
            doc_id: (doc_id, keep_id, len(group), doc_id == keep_id, sha256(normalized))
            for _, doc_id in group
        }
    result = find_exact_duplicates(documents(spark, texts), keep_text=False, **options)
    assert collect_by_id(result) == expected


@examples(database=None, deadline=None)
@given(strategies.lists(strategies.integers(0, 9) | strategies.integers(0, 2**62)))
def test_golomb_codes_round_trip(numbers):
    assert golomb.decode(
        golomb.encode(np.sort(np.array(numbers, int)))
    ).tolist() == sorted(numbers)


def test_golomb_overhead_is_under_two_bits_per_value():
    values = np.sort(np.random.default_rng(0).integers(0, 10_000 << 12, 10_000))
    assert len(golomb.encode(values)) * 8 / len(values) < 12 + 2


@pytest.mark.parametrize("spare_bits", [10, -8], ids=["usual", "colliding"])
def test_groups_match_brute_force_despite_fingerprint_collisions(spark, spare_bits):
    with settings(spark, NON_DEFAULT_CONF):
        assert_matches_brute_force(spark, edge_case_texts(), spare_bits=spare_bits)


def test_handles_partitioning_change_between_scans(spark, misdirected_inboxes):
    assert_matches_brute_force(spark, edge_case_texts())


def test_shuffles_few_unique_texts(spark, monkeypatch):
    original_verify = exact_duplicates._verified
    candidate_counts = []

    def verify_spy(screened_df):
        candidate_counts.append(screened_df.filter("suspect IS NOT NULL").count())
        return original_verify(screened_df)

    monkeypatch.setattr(exact_duplicates, "_verified", verify_spy)
    find_exact_duplicates(documents(spark, [f"text {i % 4950}" for i in range(5000)]))
    assert 100 <= candidate_counts[0] < 120


def test_keeps_one_row_per_group_and_ranks_null_ids_last(spark):
    rows = [(5, "a"), (5, "a"), (None, "a"), (None, "b"), (5, "a ")]
    docs = documents(spark, rows).withColumns({"row": F.lit(9), "kept": F.lit("old")})
    actual = to_multiset(
        find_exact_duplicates(docs, ignore=""),
        "doc_id",
        "text",
        "keep_id",
        "kept",
        "row",
    )
    expected = [(5, True), (5, False), (5, False), (None, True), (5, True)]
    assert actual == Counter(
        (*row, *outcome, 9) for row, outcome in zip(rows, expected)
    )


def test_empty_input_returns_no_rows(spark):
    assert find_exact_duplicates(documents(spark, [])).count() == 0


def test_query_matches_reference_sql(spark, corpus_dir):
    expected = run_reference_sql(corpus_dir, "documents", "exact_duplicate_groups")
    assert_same_table(exact_duplicate_groups(spark, corpus_dir), expected)


def test_message_count_does_not_grow_with_shuffle_partitions(spark, monkeypatch):
    original_store, owner_counts = Inbox.store, []

    def store_spy(df, path):
        inbox = original_store(df, path)
        owner_counts.append(
            df.sparkSession.read.parquet(path).select("owner").distinct().count()
        )
        return inbox

    monkeypatch.setattr(Inbox, "store", store_spy)
    cores = spark.sparkContext.defaultParallelism
    with settings(spark, {"spark.sql.shuffle.partitions": str(10 * cores)}):
        assert_matches_brute_force(spark, [f"text {i % 900}" for i in range(1000)])
    assert max(owner_counts) <= cores
