"""Test the optimized similarity operators against brute-force, all-pairs implementations."""

import random
from collections import Counter, defaultdict

import pytest

from dimlake.archive import Archive
from dimlake.crosscheck import build_duckdb_sql
from dimlake.matching.best_match import best_match_songplays
from dimlake.operators.overlap import top_k_by_overlap
from dimlake.operators.similarity import edit_distance_join, with_nearest
from tests.support import (
    NON_DEFAULT_CONF,
    assert_same_table,
    to_multiset,
    frame,
    play,
    run_duckdb,
    settings,
    song,
    staged_catalog,
    staged_events,
)

LETTERS = "abß🌙"


def levenshtein(source, target):
    row = list(range(len(target) + 1))
    for i, a in enumerate(source, 1):
        prev_row, row = row, [i]
        for j, b in enumerate(target, 1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (a != b)))
    return row[-1]


def add_typos(rng, text, num_edits):
    for _ in range(num_edits):
        pos = rng.randint(0, len(text))
        text = text[:pos] + rng.choice(["", *LETTERS]) + text[pos + rng.randrange(2) :]
    return text


@pytest.mark.parametrize("limit", [0, 1, 2])
def test_edit_distance_join_finds_all_pairs_within_limit(spark, either_join, limit):
    rng = random.Random(limit)
    targets = {(n % 2, "".join(rng.choices(LETTERS, k=n % 23))) for n in range(92)}
    probes = {
        (k, add_typos(rng, text, n % 4))
        for k, text in sorted(targets)
        for n in range(8)
    }
    expected = Counter(
        (key, probe, target, distance)
        for key, probe in probes
        for target_key, target in targets
        if key == target_key and (distance := levenshtein(probe, target)) <= limit
    )
    input_dfs = frame(spark, "k int, p string", probes), frame(
        spark, "k int, t string", targets
    )
    matches = edit_distance_join(*input_dfs, ["k"], "p", "t", limit)
    assert to_multiset(matches, "k", "p", "t", "distance") == expected


@pytest.mark.parametrize("long_frame", [1, 16])
def test_edit_distance_join_finds_all_pairs_when_resegmenting_strings_with_common_affixes(
    spark, monkeypatch, long_frame
):
    monkeypatch.setattr("dimlake.operators.similarity._LONG_FRAME", long_frame)
    monkeypatch.setattr("dimlake.operators.similarity._CROWD", 2)
    rng = random.Random(0)
    templates = [
        "Live at the hall {}",
        "{} (remastered twice)",
        "Take {} of many",
        "{}",
    ]
    targets = {
        fmt.format("".join(rng.choices(LETTERS, k=5)))
        for fmt in templates
        for _ in range(25)
    }
    probes = {
        add_typos(rng, text, n % 4) for text in sorted(targets) for n in range(1, 7)
    }
    expected = Counter(
        (p, t) for p in probes for t in targets if levenshtein(p, t) <= 2
    )
    input_dfs = frame(spark, "p string", zip(probes)), frame(
        spark, "t string", zip(targets)
    )
    assert (
        to_multiset(edit_distance_join(*input_dfs, [], "p", "t"), "p", "t") == expected
    )


def test_edit_distance_join_does_not_truncate_long_strings(spark):
    prefix = "la " * 700
    probes = frame(spark, "p string", [(prefix + "xy",), (prefix + "xyz",)])
    matches = edit_distance_join(
        probes, frame(spark, "t string", [(prefix,)]), [], "p", "t"
    )
    assert to_multiset(matches, "p", "distance") == Counter([(prefix + "xy", 2)])


def test_with_nearest_returns_lower_and_upper_neighbors(spark):
    points = frame(
        spark, "k int, x double, v string", [(1, 1, "a"), (1, 5, "b"), (2, 3, "c")]
    )
    probes = frame(
        spark, "k int, x double", [(1, 0.0), (1, 1.0), (1, 3.0), (1, 9.0), (3, 3.0)]
    )
    with settings(spark, NON_DEFAULT_CONF):
        assert set(to_multiset(with_nearest(probes, points, ["k"], "x", "v"))) == {
            (1, 0.0, None, "a"),
            (1, 1.0, "a", "a"),
            (1, 3.0, "a", "b"),
            (1, 9.0, "b", None),
            (3, 3.0, None, None),
        }


def test_best_match_agrees_with_duckdb_when_candidates_exceed_shortlist(
    spark, odd_archive
):
    archive = Archive(spark, odd_archive)
    assert_same_table(
        best_match_songplays(archive.events, archive.catalog, shortlist=1),
        run_duckdb(odd_archive, build_duckdb_sql("best_match_songplays")),
    )


@pytest.mark.parametrize("shortlist", [32, 1000])
def test_best_match_breaks_floating_point_duration_ties_by_smallest_id(
    spark, shortlist
):
    long_songs = [song(f"A{n:02d}", duration=1e6 + n) for n in range(33)]
    short_songs = [song(f"B{n + 1}", duration=n * 1e-15) for n in range(3)]
    expected_by_length = {
        200.0: "B1",
        2e-15: "B3",
        1e6 + 32: "A32",
        1e30: "A00",
        float("inf"): "A00",
    }
    plays = [
        play("2025-01-01", user_id, length=length)
        for user_id, length in enumerate(expected_by_length)
    ]
    matches = best_match_songplays(
        staged_events(spark, plays),
        staged_catalog(spark, long_songs + short_songs),
        shortlist,
    )
    assert to_multiset(matches, "user_id", "song_id") == Counter(
        enumerate(expected_by_length.values())
    )


@pytest.mark.parametrize(
    ("n_wide", "min_shared", "narrow"),
    [(0, 2, 256), (1, 2, 8), (3, 2, 8), (3, 1, 8), (6, 3, 8), (70, 2, 4)],
)
def test_top_k_by_overlap_is_exact_for_any_number_of_large_groups(
    spark, monkeypatch, n_wide, min_shared, narrow
):
    monkeypatch.setattr("dimlake.operators.overlap._PRODUCTS_PER_STEP", 200)
    rng = random.Random(n_wide)
    group_sizes = [rng.randint(20, 60) for _ in range(n_wide)] + rng.choices(
        range(1, 5), k=150
    )
    data = [
        (item, group)
        for group, n in enumerate(group_sizes)
        for item in rng.sample(range(60), n)
    ]
    groups_by_item = defaultdict(set)
    for item, group in data:
        groups_by_item[item].add(group)

    expected = Counter()
    for item, groups in groups_by_item.items():
        neighbors = sorted(
            (
                -len(groups & other_groups) / len(groups | other_groups),
                other_item,
                len(groups & other_groups),
            )
            for other_item, other_groups in groups_by_item.items()
            if other_item != item and len(groups & other_groups) >= min_shared
        )
        expected.update(
            (item, rank, other_item, num_shared, -neg_jaccard)
            for rank, (neg_jaccard, other_item, num_shared) in enumerate(
                neighbors[:3], 1
            )
        )

    df = frame(spark, "i int, g bigint", [*data, *data[:50], (None, 0), (1, None)])
    assert expected
    assert (
        to_multiset(top_k_by_overlap(df, "i", "g", 3, min_shared, narrow)) == expected
    )
