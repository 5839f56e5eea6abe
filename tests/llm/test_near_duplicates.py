import random
import string
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from dimlake.llm import tiles
from dimlake.llm.minhash import MinHash
from dimlake.llm.near_duplicates import find_near_duplicates
from dimlake.llm.queries import near_duplicate_groups
from dimlake.workspace import Scratch
from tests.llm.support import (
    collect_by_id,
    documents,
    prose,
    random_words,
    read_corpus_rows,
    split_words,
)
from tests.support import NON_DEFAULT_CONF, to_multiset, frame, settings, values

ASCII_LOWERCASE_MAP = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def shingles(text, size):
    words = split_words((text or "").translate(ASCII_LOWERCASE_MAP))
    starts = range(max(len(words) - size + 1, bool(words)))
    return {tuple(words[start : start + size]) for start in starts}


def brute_force_dedupe(texts, size):
    """Compare all pairs and return ``(doc_id, n_shingles, component_id, kept)`` keyed by ID."""
    shingle_sets = {doc_id: shingles(text, size) for doc_id, text in texts.items()}
    labels = {doc_id: doc_id for doc_id in shingle_sets}
    for (a, set_a), (b, set_b) in combinations(shingle_sets.items(), 2):
        min_size, max_size = sorted((len(set_a), len(set_b)))
        if (
            min_size
            and 5 * min_size >= 4 * max_size
            and 9 * len(set_a & set_b) >= 4 * (min_size + max_size)
        ):
            low, high = sorted((labels[a], labels[b]))
            labels = {
                doc_id: low if label == high else label
                for doc_id, label in labels.items()
            }
    return {
        doc_id: (doc_id, len(shingle_sets[doc_id]), label, label == doc_id)
        for doc_id, label in labels.items()
    }


def apply_random_edits(words, n_edits, seed):
    edited = list(words)
    for position in random.Random(seed).sample(range(len(words)), n_edits):
        edited[position] = f"edit{seed}-{position}"
    return " ".join(edited)


def assert_matches_brute_force(spark, texts, size, **options):
    result = find_near_duplicates(
        documents(spark, texts), MinHash(shingle_words=size), **options
    )
    assert collect_by_id(result.drop("text")) == brute_force_dedupe(
        dict(enumerate(texts)), size
    )


@pytest.mark.parametrize("size", [1, 2, 5])
def test_hashed_shingles_preserve_set_and_intersection_sizes(size):
    rng = random.Random(0)
    parts = ["a", "A", "b", "É", "é", " ", " ", "\n", "\v", "\u00a0", "\x1c"]
    texts = ["".join(rng.choices(parts, k=k % 30)) for k in range(150)]
    hashed = MinHash(shingle_words=size).shingle_sets(pa.array(["skipped", *texts])[1:])
    expected = [shingles(text, size) for text in texts]
    assert list(map(len, hashed)) == list(map(len, expected))
    for a, b in combinations(range(len(texts)), 2):
        assert len(np.intersect1d(hashed[a], hashed[b])) == len(
            expected[a] & expected[b]
        )


@pytest.mark.parametrize("bits", [1, 2, 8])
@pytest.mark.parametrize(("shared", "own"), [(8, 1), (400, 50), (100, 100), (0, 50)])
def test_jaccard_estimates_are_unbiased_with_full_recall_at_threshold(
    bits, shared, own
):
    minhash = MinHash(bits=bits)
    rng = np.random.default_rng(0)
    hashes = rng.integers(0, 2**64, (200, shared + 2 * own), np.uint64)
    left = minhash.minima(hashes[:, own:])
    right = minhash.minima(hashes[:, :-own])
    estimates = minhash.estimate(minhash.signatures(left), minhash.signatures(right))
    band_match = (minhash.bands(left) == minhash.bands(right)).any(axis=1)
    jaccard = shared / (shared + 2 * own)
    assert estimates.mean() == pytest.approx(jaccard, abs=0.01)
    assert (band_match & (estimates >= minhash.least_estimate)).tolist() == [
        jaccard >= 0.8
    ] * 200


def test_transitive_matches_and_threshold_boundary(spark):
    words = random_words(400, 1)
    chain = [" ".join(words[start : start + 100]) for start in range(0, 300, 10)]
    random.Random(0).shuffle(chain)
    boundary_texts = ["a b c d e f", "A b c\nd e", "k l m n o", "k l m n"]
    short_texts = ["word", " WORD ", "Élan", "élan", "", "", None, " \n"]
    assert_matches_brute_force(spark, chain + boundary_texts + short_texts, 2)


def test_skewed_buckets_match_brute_force_with_small_block_size(spark):
    base = random_words(100, 1)
    passage = " ".join(random_words(60, 2))
    texts = [apply_random_edits(base, 1 + seed % 9, seed) for seed in range(150)] + [
        " ".join(base)
    ] * 100
    texts += [f"{passage} {prose(6 + seed % 20, seed + 9)}" for seed in range(80)]
    texts += [f"{text} again" for text in texts[-20:]]
    random.Random(0).shuffle(texts)
    with settings(spark, NON_DEFAULT_CONF):
        assert_matches_brute_force(spark, texts, 2, block_size=5)


def test_tiles_cover_all_non_core_pairs_with_bounded_size(spark):
    rows = [(0, node, max(node, 299), 1.0, [0]) for node in range(330)]
    schema = "home long, node long, label long, weight double, signature array<long>"
    members = frame(spark, schema, rows)
    tiled = tiles.build_covering_tiles(
        members, tiles.plan_blocks(members, block_size=10)
    )
    groups = [
        row[-1]
        for row in tiled.groupBy("low", "high").agg(F.collect_list("node")).collect()
    ]
    covered_pairs = {
        pair for group in groups for pair in combinations(sorted(group), 2)
    }
    assert covered_pairs >= {(a, b) for a, b in combinations(range(330), 2) if b >= 300}
    assert max(map(len, groups)) < 40 and len(groups) <= 3 * 33


def test_texts_sharing_only_a_passage_are_not_candidates(spark):
    passage = prose(70, 0)
    rows = [(node, node, f"{passage} {prose(30, node)}") for node in range(1, 50)]
    rows += [(50, 50, f"{rows[0][2]} again"), (51, 2, rows[1][2]), (52, 52, passage)]
    with Scratch(spark) as scratch:
        df = frame(spark, "node long, label long, text string", rows)
        candidates = tiles.find_linkable_nodes(df, MinHash(), scratch)
        assert sorted(values(candidates, "node")) == [1, 50, 52]


def test_handles_partitioning_change_between_scans(spark, misdirected_inboxes):
    words = random_words(40_000, 1)
    different_suffix = " ".join(words[:30_000] + random_words(10_000, 2))
    assert_matches_brute_force(
        spark,
        [
            apply_random_edits(words, 100, 1),
            different_suffix,
            apply_random_edits(words, 100, 2),
        ],
        5,
    )


def test_handles_duplicates_null_ids_and_conflicting_columns(spark):
    text = prose(50, 1)
    rows = [
        (5, text),
        (5, text),
        (None, f"{text} more"),
        (None, "alone"),
        (5, "b"),
        (1, "b"),
    ]
    docs = documents(spark, rows).withColumns({"key": F.lit(9), "kept": F.lit("old")})
    actual = to_multiset(
        find_near_duplicates(docs), "doc_id", "component_id", "kept", "key"
    )
    expected = [(5, 5, True), (5, 5, True), (None, 5, False), (None, None, True)]
    assert actual == Counter(
        (*row, 9) for row in [*expected, (5, 1, False), (1, 1, True)]
    )


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(documents(spark, [])).count() == 0


@pytest.mark.parametrize("wrong", [{"bits": 3}, {"threshold": 0}, {"shingle_words": 0}])
def test_rejects_invalid_settings(wrong):
    with pytest.raises(ValueError):
        MinHash(**wrong)


def test_query_matches_brute_force(spark, corpus_dir):
    texts = {
        doc["doc_id"]: doc["text"] for doc in read_corpus_rows(corpus_dir, "documents")
    }
    assert collect_by_id(
        near_duplicate_groups(spark, corpus_dir)
    ) == brute_force_dedupe(texts, 2)
