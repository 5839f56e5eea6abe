"""Compare near-duplicate candidates in bounded-size tiles without materializing all pairs.

Candidates are grouped into buckets, as rows of ``home`` (the bucket key), ``node`` (a distinct
text), ``label`` (its current connected component), ``weight`` and ``signature``. A bucket is split
into blocks, and a tile is one block or a pair of blocks. A task compares the texts in one tile,
skips pairs that are already connected, and returns fewer edges than it has input texts.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from dimlake.llm.batches import Batches, lists_to_matrix, map_batches, slice_batches
from dimlake.llm.minhash import MinHash
from dimlake.operators.joins import lookup_join
from dimlake.workspace import Scratch, get_shuffle_partitions

_TILE_KEY = ("home", "low", "high")
_SHINGLES_PER_WEIGHT = 1000
_SLICE_BYTES = 2 << 20


def weight(n_shingles: Column) -> Column:
    """Return a text's contribution to the block size: 1, or more for long texts."""
    return F.greatest(F.lit(1.0), n_shingles / _SHINGLES_PER_WEIGHT)


def build_single_block_tiles(
    members: DataFrame, block_size: int, seed: int, scratch: Scratch
) -> DataFrame:
    """Build tiles by hashing each member, with ``seed``, into exactly one block of its bucket."""
    block_counts = members.groupBy("home").agg(
        F.ceil(F.sum("weight") / block_size).alias("n_blocks")
    )
    oversized_buckets = scratch.materialize(block_counts.filter(F.col("n_blocks") > 1))
    block = F.pmod(F.xxhash64(F.lit(seed), "node"), F.coalesce("n_blocks", F.lit(1)))
    joined = lookup_join(members, oversized_buckets, ["home"], spread_by="node")
    return _select_tile_columns(joined.withColumns({"block": block, "other": block}))


def plan_blocks(members: DataFrame, block_size: int) -> DataFrame:
    """Compute block counts for each bucket that contains more than one component.

    ``core`` is the label with the largest total weight. ``n_core`` is the number of blocks for that
    component, and ``n_loose`` is the number for the remaining members.
    """
    component_weights = members.groupBy("home", "label").agg(
        F.sum("weight").alias("weight")
    )
    buckets = component_weights.groupBy("home").agg(
        F.max(F.struct("weight", "label")).alias("core"),
        F.sum("weight").alias("weight"),
    )
    return buckets.filter(F.col("weight") > F.col("core.weight")).select(
        "home",
        F.col("core.label").alias("core"),
        F.ceil(F.col("core.weight") / block_size).alias("n_core"),
        F.ceil((F.col("weight") - F.col("core.weight")) / block_size).alias("n_loose"),
    )


def build_covering_tiles(members: DataFrame, block_plan: DataFrame) -> DataFrame:
    """Build tiles covering every pair in a bucket, except pairs within its core component."""
    n_core = F.col("n_core")
    n_loose = F.col("n_loose")
    node_hash = F.xxhash64("node")
    in_core = F.col("label") == F.col("core")
    block = F.when(in_core, n_loose + F.pmod(node_hash, n_core)).otherwise(
        F.pmod(node_hash, n_loose)
    )
    n_paired_blocks = F.when(in_core, n_loose).otherwise(n_loose + n_core)
    paired_block = F.explode(F.sequence(F.lit(0), n_paired_blocks - 1))
    joined = lookup_join(members, block_plan, ["home"], "inner", spread_by="node")
    return _select_tile_columns(
        joined.select("*", block.alias("block"), paired_block.alias("other"))
    )


def find_linkable_nodes(
    texts: DataFrame, minhash: MinHash, scratch: Scratch
) -> DataFrame:
    """Return nodes that share enough shingles with all other components combined to possibly match one.

    The filter is exact, and its cost scales with the texts rather than with the number of pairs.
    """

    def compute_shingles(batches: Batches) -> Batches:
        for batch in slice_batches(batches, "text", _SLICE_BYTES):
            shingle_sets = [
                hashes.view(np.int64) for hashes in minhash.shingle_sets(batch["text"])
            ]
            yield batch.select(["node", "label"]).append_column(
                "shingles", pa.array(shingle_sets)
            )

    shingle_sets = map_batches(
        texts, compute_shingles, "node long, label long, shingles array<long>"
    )
    node_shingles = scratch.materialize(shingle_sets).select(
        "node",
        "label",
        F.size("shingles").alias("size"),
        F.explode("shingles").alias("shingle"),
    )
    shingle_flags = node_shingles.groupBy("shingle").agg(
        (F.min("label") < F.max("label")).alias("several")
    )
    shared = lookup_join(
        node_shingles,
        scratch.materialize(shingle_flags.filter("several")),
        ["shingle"],
        "semi",
    )
    shared_counts = shared.groupBy("node", "size").count()
    return shared_counts.filter(
        F.col("count") >= F.floor(F.col("size") * minhash.threshold)
    )


def find_verified_edges(
    tiles: DataFrame, texts: DataFrame, minhash: MinHash
) -> DataFrame:
    """Return (``source``, ``target``) edges between components with verified similar texts.

    Signatures are compared first, so text is shuffled to a tile only for nodes with a candidate match.
    """

    def group_by_tile(rows: DataFrame) -> GroupedData:
        # An explicit partition count stops Spark from coalescing small but compute-heavy partitions.
        return rows.repartition(
            get_shuffle_partitions(rows.sparkSession), *_TILE_KEY
        ).groupBy(*_TILE_KEY)

    def filter_candidates(tile: pa.Table) -> pa.Table:
        return tile.filter(_Tile(tile, minhash).have_partners())

    def verify_candidates(tile: pa.Table) -> pa.Table:
        return _Tile(tile, minhash).links()

    candidates = group_by_tile(tiles).applyInArrow(filter_candidates, tiles.schema)
    return group_by_tile(candidates.join(texts, "node")).applyInArrow(
        verify_candidates, "source long, target long"
    )


def _select_tile_columns(assignments: DataFrame) -> DataFrame:
    low = F.least("block", "other")
    high = F.greatest("block", "other")
    tile_key = ("home", low.alias("low"), high.alias("high"))
    return assignments.select(*tile_key, "block", "node", "label", "signature")


class _Tile:
    def __init__(self, rows: pa.Table, minhash: MinHash):
        self._rows = rows
        self._minhash = minhash
        self._signatures = lists_to_matrix(rows["signature"])
        self._labels = rows["label"].to_numpy().copy()
        # Pairs within a block are compared only in that block's single-block tile.
        is_single_block = rows["low"][0] == rows["high"][0]
        self._sides = (
            np.arange(len(rows)) if is_single_block else rows["block"].to_numpy()
        )

    def have_partners(self) -> np.ndarray:
        """Return a boolean mask of the rows that have a candidate match by signature."""
        has_candidate = np.zeros(len(self._rows), bool)
        for row_index in range(len(has_candidate) - 1):
            candidates = self._partners(row_index)
            has_candidate[candidates] = True
            has_candidate[row_index] |= len(candidates) > 0
        return has_candidate

    def links(self) -> pa.Table:
        """Return an edge from each merged label to the smallest label connected to it in this tile."""
        batches = slice_batches(self._rows.to_batches(), "text", _SLICE_BYTES)
        shingle_sets = [
            hashes
            for batch in batches
            for hashes in self._minhash.shingle_sets(batch["text"])
        ]
        labels = self._labels
        for row_index, shingles in enumerate(shingle_sets[:-1]):
            candidates = self._partners(row_index)
            if len(candidates):
                is_similar = self._minhash.are_similar(
                    shingles, [shingle_sets[i] for i in candidates]
                )
                labels_to_merge = np.append(
                    labels[candidates[is_similar]], labels[row_index]
                )
                labels[np.isin(labels, labels_to_merge)] = labels_to_merge.min()
        old_labels, first_indices = np.unique(
            self._rows["label"].to_numpy(), return_index=True
        )
        changed = old_labels != labels[first_indices]
        return pa.table(
            {"source": old_labels[changed], "target": labels[first_indices][changed]}
        )

    def _partners(self, row_index: int) -> np.ndarray:
        """Return indices of later rows in other components that pass the estimated similarity cutoff."""
        later_rows = slice(row_index + 1, None)
        needs_comparison = self._labels[later_rows] != self._labels[row_index]
        needs_comparison &= self._sides[later_rows] != self._sides[row_index]
        candidates = np.flatnonzero(needs_comparison) + row_index + 1
        estimates = self._minhash.estimate(
            self._signatures[row_index], self._signatures[candidates]
        )
        return candidates[estimates >= self._minhash.least_estimate]
