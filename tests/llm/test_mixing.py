import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from dimlake.llm import mixing
from dimlake.llm.queries import source_mix, sample_default_mix
from tests.llm.support import (
    collect_by_id,
    documents,
    prose,
    read_corpus_rows,
    split_words,
)
from tests.support import NON_DEFAULT_CONF, to_multiset, frame, settings

MEASURED_SCHEMA = "doc_id long, source string, size long, quality double"
SOURCES_SCHEMA = "source string, source_size long, weight double"
TARGETS_SCHEMA = "source string, source_size long, target double"


def compute_reference_targets(sizes, weights, budget_ratio=1.0):
    """Compute targets iteratively: allocate by weight, cap at 3x size, redistribute the excess."""
    capped = {}
    while True:
        remaining = budget_ratio * sum(sizes.values()) - sum(capped.values())
        uncapped_weight = sum(
            weights[source] for source in sizes if source not in capped
        )
        uncapped = {
            s: remaining * weights[s] / (uncapped_weight or 1)
            for s in sizes
            if s not in capped
        }
        newly_capped = {
            s: 3 * sizes[s] for s, target in uncapped.items() if target > 3 * sizes[s]
        }
        if not newly_capped:
            return capped | uncapped
        capped |= newly_capped


def assert_standard_mix(rows):
    """Check (source, size, target, copies) tuples against source weights cycling 1, 2, 3."""
    groups = defaultdict(list)
    for source, *rest in rows:
        groups[source].append(rest)
    sources = sorted(groups, key=lambda source: (source is None, source))
    sizes = {
        source: sum(size for size, _, _ in docs) for source, docs in groups.items()
    }
    targets = compute_reference_targets(
        sizes, {source: 1 + i % 3 for i, source in enumerate(sources)}
    )
    for source, docs in groups.items():
        epochs = targets[source] // sizes[source] if sizes[source] else 0
        assert all(target == pytest.approx(targets[source]) for _, target, _ in docs)
        assert all(epochs <= copies <= min(epochs + 1, 3) for _, _, copies in docs)
        sampled_size = sum(size * copies for size, _, copies in docs)
        assert (
            abs(sampled_size - targets[source])
            <= max(size for size, _, _ in docs) / 2 + 1e-6
        )


@pytest.mark.parametrize("share", [0.3, 2.0, 5.0])
def test_targets_match_iterative_reallocation(spark, share):
    rng = random.Random(0)
    rows = [
        (f"s{i}", int(10 ** rng.uniform(0, 4)), rng.choice([1, 2, 9]))
        for i in range(40)
    ]
    rows += [("empty", 0, 5), ("unwanted", 50, 0), (None, 70, None)]
    result = mixing.with_targets(frame(spark, SOURCES_SCHEMA, rows), share).select(
        "source", "target"
    )
    expected = compute_reference_targets(
        {s: n for s, n, _ in rows}, {s: w or 0 for s, _, w in rows}, share
    )
    assert dict(result.collect()) == pytest.approx(expected)


def test_mix_of_skewed_and_edge_case_sources_is_deterministic_across_configs(spark):
    rng = random.Random(1)
    sources = ["hot"] * 30 + ["", "B", "a", "a", "é", "😀", "\uffff", None, None]
    rows = [
        (i, rng.choice(sources), rng.randrange(50), rng.random()) for i in range(2000)
    ]
    docs = frame(spark, MEASURED_SCHEMA, [*rows, (-1, "wordless", 0, None)])
    actual = collect_by_id(sample_default_mix(docs))
    assert_standard_mix(
        (r.source, r["size"], r.target, r.copies) for r in actual.values()
    )
    with settings(spark, NON_DEFAULT_CONF):
        assert collect_by_id(sample_default_mix(docs.repartition(7))) == actual


def test_samples_documents_in_proportion_to_quality(spark):
    docs = frame(
        spark,
        MEASURED_SCHEMA,
        [(i, "s", 1, (1.0, 4.0, None)[i % 3]) for i in range(60_000)],
    )
    result = mixing.sample_to_targets(
        docs, frame(spark, TARGETS_SCHEMA, [("s", 60_000, 61_500.0)])
    )
    upsampled_counts = to_multiset(result.filter("copies = 2"), "quality")
    assert upsampled_counts.total() == 1500 and not upsampled_counts[(None,)]
    assert upsampled_counts[(4.0,)] / upsampled_counts[(1.0,)] == pytest.approx(
        4, rel=0.15
    )
    assert to_multiset(mixing.explode_copies(result), "epoch") == Counter(
        {(0,): 60_000, (1,): 1500}
    )


def test_handles_duplicates_nulls_and_conflicting_columns(spark):
    rows = [
        (1, "a", 5, 1.0),
        (1, "a", 5, 1.0),
        (None, "a", None, -1.0),
        (2, "unplanned", 5, 1.0),
    ]
    docs = frame(spark, MEASURED_SCHEMA, rows).withColumns(
        {"draw": F.lit("x"), "copies": F.lit("old")}
    )
    result = mixing.sample_to_targets(
        docs, frame(spark, TARGETS_SCHEMA, [("a", 10, 16.0)])
    )
    expected = Counter({(1, "x", 2): 2, (None, "x", 1): 1, (2, "x", 0): 1})
    assert to_multiset(result, "doc_id", "draw", "copies") == expected
    assert sample_default_mix(frame(spark, MEASURED_SCHEMA, [])).count() == 0


def test_size_is_word_count_of_full_text(spark):
    texts = [None, "", "a\u00a0b\vc ###", prose(100_000, 1)]
    actual = collect_by_id(
        mixing.with_size_and_quality(documents(spark, texts)).drop("text")
    )
    assert [actual[doc_id][1:] for doc_id in range(4)] == [
        (0, None),
        (0, None),
        (3, 6 / 9),
        (100_000, 1),
    ]


def test_query_meets_every_source_target(spark, corpus_dir):
    actual = collect_by_id(source_mix(spark, corpus_dir))
    docs = [
        (doc, actual[doc["doc_id"]])
        for doc in read_corpus_rows(corpus_dir, "documents")
    ]
    assert all(row["size"] == len(split_words(doc["text"])) for doc, row in docs)
    assert all(row.taken == row["size"] * row.copies for _, row in docs)
    assert_standard_mix(
        (doc["source"], row["size"], row.target, row.copies) for doc, row in docs
    )
