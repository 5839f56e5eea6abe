"""Modularity-based community detection, adapted from the Louvain method (Blondel et al., 2008).

All nodes select their best neighbouring community in parallel, using one join and two aggregations.
When modularity stops improving, each community is contracted into a single node and the process
repeats on the smaller graph until no communities merge. The number of communities is determined
automatically, and the result is deterministic.
"""

import math
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimlake.operators.graph import symmetrize_edges
from dimlake.operators.joins import RepeatedLookup, lookup_join
from dimlake.workspace import Scratch, materialize

# Skip a different subset of nodes in each pass, or simultaneous moves could oscillate forever.
_SKIPPED_NODE_FRACTION = 0.2


def find_communities(
    edges: DataFrame, resolution: float = 1.0, min_gain: float = 1e-3
) -> DataFrame:
    """Assign each ``node`` to a ``community``, using node values as community labels.

    Args:
        edges: Undirected edges, each listed once, as ``source``, ``target`` and integer ``weight``.
        resolution: Higher values give more and smaller communities.
        min_gain: Minimum modularity gain required to run another pass at the current level.
    """
    with Scratch(edges.sparkSession) as scratch:
        graph = scratch.materialize(symmetrize_edges(edges))
        assignments = communities = _optimize_modularity(
            graph, resolution, min_gain, scratch
        )
        while communities.select(F.count_distinct("community") < F.count("*")).first()[
            0
        ]:
            graph = scratch.materialize(_contract_graph(graph, communities))
            communities = _optimize_modularity(graph, resolution, min_gain, scratch)
            assignments = scratch.materialize(
                _relabel(assignments, "community", communities)
            )
        return materialize(assignments.select("node", "community"))


def _optimize_modularity(
    edges: DataFrame, resolution: float, min_gain: float, scratch: Scratch
) -> DataFrame:
    """Start from singleton communities and move nodes until modularity stops improving."""
    degrees = edges.groupBy(F.col("source").alias("node")).agg(
        F.sum("weight").alias("degree")
    )
    state = scratch.materialize(degrees.withColumn("community", F.col("node")))
    total_degree = state.agg(F.sum("degree")).first()[0]
    if not total_degree:
        return state.select("node", "community")

    # A zero-weight self-loop makes each node's current community one of its candidates.
    out_edges = edges.filter(F.col("source") != F.col("target")).withColumnRenamed(
        "source", "node"
    )
    self_loops = state.select(
        "node", F.col("node").alias("target"), F.lit(0).alias("weight"), "degree"
    )
    adjacency = scratch.materialize(
        lookup_join(out_edges, state.drop("community"), ["node"]).unionByName(
            self_loops
        )
    )
    best_state, best_score = state, -math.inf
    with RepeatedLookup(adjacency, ["target"]) as neighbours:
        for iteration in count():
            # Each pass also computes the modularity of its input state, up to a constant.
            next_state = scratch.materialize(
                _run_local_move_pass(
                    neighbours, state, resolution / total_degree, iteration
                )
            )
            loss, can_improve = next_state.agg(
                F.sum("loss"), F.bool_or("restless")
            ).first()
            gain = -float(loss) / total_degree - best_score
            if gain > 0:
                best_state, best_score = state, -float(loss) / total_degree
            if gain < min_gain or not can_improve:
                return best_state.select("node", "community")
            state = next_state


def _run_local_move_pass(
    neighbours: RepeatedLookup, state: DataFrame, penalty: float, iteration: int
) -> DataFrame:
    labels = state.select(F.col("node").alias("target"), "community")
    volumes = state.groupBy("community").agg(
        F.sum("degree").alias("volume"), (F.count("*") == 1).alias("single")
    )
    candidates = (
        neighbours.join(labels)
        .groupBy("node", "degree", "community")
        .agg(
            F.sum("weight").alias("pull"),
            F.bool_or(F.col("node") == F.col("target")).alias("own"),
        )
    )
    volume_without_node = F.col("volume") - F.when(
        F.col("own"), F.col("degree")
    ).otherwise(0)
    loss = penalty * F.col("degree") * volume_without_node - F.col("pull")
    candidate = F.struct(loss.alias("loss"), ~F.col("own"), "community", "single")
    moves = (
        lookup_join(candidates, volumes, ["community"])
        .groupBy("node", "degree")
        .agg(
            F.min(candidate).alias("best"),
            F.min(F.when(F.col("own"), candidate)).alias("now"),
        )
    )

    best = F.col("best.community")
    current = F.col("now.community")
    # Between two singletons, only the one with the larger label moves, so they merge, not swap.
    may_swap = F.col("best.single") & F.col("now.single") & (best > current)
    is_skipped = (
        F.pmod(F.xxhash64("node", F.lit(iteration)), 1000)
        < 1000 * _SKIPPED_NODE_FRACTION
    )
    community = (
        F.when(may_swap | is_skipped, current).otherwise(best).alias("community")
    )
    # Cast to decimal so that the total loss does not depend on summation order.
    exact_loss = F.col("now.loss").cast("decimal(28, 6)").alias("loss")
    return moves.select(
        "node", "degree", community, exact_loss, (best != current).alias("restless")
    )


def _contract_graph(edges: DataFrame, communities: DataFrame) -> DataFrame:
    community_edges = _relabel(
        _relabel(edges, "source", communities), "target", communities
    )
    return community_edges.groupBy("source", "target").agg(
        F.sum("weight").alias("weight")
    )


def _relabel(df: DataFrame, column: str, communities: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its community label."""
    labelled = lookup_join(df, communities.toDF(column, "_community"), [column])
    return labelled.drop(column).withColumnRenamed("_community", column)
