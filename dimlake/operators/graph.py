"""Connected components and PageRank over an edge table with ``source`` and ``target`` columns.

Each iteration is a join and an aggregation checkpointed to shared storage, so losing an executor
costs at most one iteration. High-degree nodes are aggregated before the shuffle and split in joins.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimlake.operators.joins import RepeatedLookup, lookup_join
from dimlake.operators.keys import with_unique_key
from dimlake.workspace import Scratch, materialize


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return each edge in both directions."""
    endpoints = F.stack(F.lit(2), "source", "target", "target", "source").alias(
        "source", "target"
    )
    return edges.select(endpoints, *edges.drop("source", "target").columns)


def assign_node_ids(
    edges: DataFrame, scratch: Scratch, *, directed: bool = True
) -> tuple[DataFrame, DataFrame]:
    """Replace node values in weighted edges with 64-bit ids to reduce the data per iteration.

    Returns the nodes (``id``, ``node``, ``out_weight``) and the edges between ids, which also have
    ``source_weight`` and ``target_weight``, the total outgoing weight of each endpoint. If
    ``directed`` is false, each edge counts as outgoing for both endpoints.
    """
    edges = scratch.materialize(edges)
    reverse_weight = F.lit(None) if directed else F.col("weight")
    endpoints = F.stack(F.lit(2), "source", "weight", "target", reverse_weight).alias(
        "node", "weight"
    )
    out_weights = (
        edges.select(endpoints).groupBy("node").agg(F.sum("weight").alias("out_weight"))
    )
    nodes = scratch.materialize(with_unique_key(out_weights, "id"))
    for endpoint in ("source", "target"):
        node_ids = nodes.toDF("id", endpoint, f"{endpoint}_weight")
        edges = (
            lookup_join(edges, node_ids, [endpoint])
            .drop(endpoint)
            .withColumnRenamed("id", endpoint)
        )
    return nodes, edges


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with the minimum node of its ``component``, omitting the minimum itself.

    Alternates the large-star and small-star steps of Kiveris et al. (2014) until every component is
    a star. The number of iterations is logarithmic in the component size.
    """
    with Scratch(edges.sparkSession) as scratch:
        graph = scratch.materialize(_canonicalize_edges(edges))
        while not _has_converged(graph):
            graph = scratch.materialize(_large_star(graph))
            graph = scratch.materialize(_small_star(graph))
        return materialize(graph.toDF("node", "component"))


def page_rank(
    edges: DataFrame, iterations: int = 10, damping: float = 0.85
) -> DataFrame:
    """Compute the PageRank ``score`` of each ``node`` from edges with a ``weight`` column.

    Scores start uniform and sum to 1. The score of dangling nodes is redistributed to all nodes.
    """
    with Scratch(edges.sparkSession) as scratch:
        nodes, indexed_edges = assign_node_ids(edges, scratch)
        probability = (F.col("weight") / F.col("source_weight")).alias("share")
        # Zero-weight self-loops keep nodes with no incoming edges in the aggregation.
        self_loops = nodes.select(F.col("id").alias("source"), "id", F.lit(0.0))
        graph = scratch.materialize(
            indexed_edges.select("source", "target", probability).union(self_loops)
        )

        n_nodes = max(nodes.count(), 1)
        scores = nodes.select(
            F.col("id").alias("source"), F.lit(1 / n_nodes).alias("score")
        )
        with RepeatedLookup(graph, ["source"]) as transitions:
            for _ in range(iterations):
                inflows = scratch.materialize(
                    transitions.join(scores)
                    .groupBy("target")
                    .agg(F.sum(F.col("score") * F.col("share")).alias("inflow"))
                )
                # Redistribute the score lost to damping and dangling nodes uniformly.
                base_score = (
                    1 - damping * (inflows.agg(F.sum("inflow")).first()[0] or 0)
                ) / n_nodes
                score = base_score + damping * F.col("inflow")
                scores = inflows.select(
                    F.col("target").alias("source"), score.alias("score")
                )
        return materialize(
            nodes.join(scores.toDF("id", "score"), "id").select("node", "score")
        )


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops, orient each edge from its larger to its smaller node, and deduplicate."""
    return (
        edges.filter(F.col("source") != F.col("target"))
        .select(
            F.greatest("source", "target").alias("source"),
            F.least("source", "target").alias("target"),
        )
        .distinct()
    )


def _get_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("source").agg(F.min("target").alias("smallest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = _get_min_neighbours(edges).withColumnRenamed("source", "target")
    joined = lookup_join(edges, min_neighbours, ["target"])
    return joined.select("source", F.coalesce("smallest", "target").alias("target"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    is_smallest = F.col("target") == F.col("smallest")
    new_source = F.when(is_smallest, F.col("source")).otherwise(F.col("target"))
    joined = lookup_join(edges, _get_min_neighbours(edges), ["source"])
    return joined.select(
        new_source.alias("source"), F.col("smallest").alias("target")
    ).distinct()


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every component is a star, meaning each source node has exactly one edge."""
    endpoints = F.stack(F.lit(2), "source", F.lit(True), "target", F.lit(False)).alias(
        "node", "points"
    )
    not_converged = F.bool_or("points") & (F.count("*") > 1)
    return (
        edges.select(endpoints)
        .groupBy("node")
        .agg(not_converged.alias("open"))
        .filter("open")
        .isEmpty()
    )
