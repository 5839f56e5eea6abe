import random
from collections import defaultdict
from itertools import combinations, pairwise

import numpy as np
import pytest

from dimlake.operators.communities import find_communities
from dimlake.operators.graph import connected_components, page_rank
from tests.support import frame

EDGES_SCHEMA = "source int, target int, weight bigint"


def test_connected_components_handles_long_chains_stars_and_random_graphs(
    spark, either_join
):
    rng = random.Random(1)
    node_ids = rng.sample(range(10_000), 700)
    chain = node_ids[:300]
    star = node_ids[300:600]
    random_graph = node_ids[600:]
    edges = [
        *pairwise(chain),
        *((max(star), leaf) for leaf in star),
        *pairwise(random_graph),
        *(rng.choices(random_graph, k=2) for _ in range(200)),
    ]
    components_df = connected_components(
        frame(spark, EDGES_SCHEMA, [(*edge, 1) for edge in edges * 2])
    )
    expected = [
        (node, min(nodes))
        for nodes in (chain, star, random_graph)
        for node in nodes
        if node != min(nodes)
    ]
    assert sorted(components_df.collect()) == sorted(expected)


def test_page_rank_matches_power_iteration(spark, either_join):
    rng = random.Random(2)
    # Node 0 is a hub, 18 is a dangling node, and 19 has no incoming edges.
    pairs = {(rng.choice([0, rng.randrange(18)]), rng.randrange(19)) for _ in range(90)}
    pairs |= {(19, node) for node in range(19)} | {(3, 3)}
    edges = [(*pair, rng.randint(1, 9)) for pair in sorted(pairs)]

    transition_matrix = np.zeros((20, 20))
    for source, target, weight in edges:
        transition_matrix[source, target] = weight
    transition_matrix[transition_matrix.sum(axis=1) == 0] = 1
    transition_matrix /= transition_matrix.sum(axis=1, keepdims=True)
    scores = np.full(20, 1 / 20)
    for _ in range(4):
        scores = 0.15 / 20 + 0.85 * scores @ transition_matrix

    ranks_df = page_rank(frame(spark, EDGES_SCHEMA, edges), iterations=4)
    assert dict(ranks_df.collect()) == pytest.approx(dict(enumerate(scores)), rel=1e-12)


def test_find_communities_recovers_planted_partition_despite_hub(spark):
    rng = random.Random(3)
    edges = [
        (a, b, rng.randint(1, 3))
        for a, b in combinations(range(100), 2)
        if rng.random() < (0.6 if a % 5 == b % 5 else 0.02)
    ]
    hub_edges = [(node, 100, 1) for node in range(100)]
    members = defaultdict(set)
    for node, community in find_communities(
        frame(spark, EDGES_SCHEMA, edges + hub_edges)
    ).collect():
        members[community].add(node)
    communities = {frozenset(nodes - {100}) for nodes in members.values()} - {
        frozenset()
    }
    assert communities == {frozenset(range(start, 100, 5)) for start in range(5)}
