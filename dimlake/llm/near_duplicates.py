"""Near-duplicate detection using b-bit MinHash and locality-sensitive hashing (LSH).

1. Each distinct text becomes a node, with one LSH bucket per band and a packed signature.
2. Nodes that share a bucket are candidates. Only their texts are read again and shuffled.
3. A cheap pass assigns each candidate to one block of likely matches. Pairs are pruned by signature
   and verified on the full shingle sets, and the edges are merged into connected components. Even
   a huge cluster of near-duplicates converges in a few such passes, at a cost linear in its size.
4. A final pass compares all nodes that share a bucket but not yet a component, so no bucket is
   capped and no candidate dropped. Large neighbourhoods are first pruned of texts with too many
   unique shingles to match. The remaining work grows with the product of the sizes of a
   neighbourhood's unconnected parts, but is split into tiles that run on any number of executors.
"""

import math
from functools import partial
from itertools import count

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimlake.llm import tiles
from dimlake.llm.batches import (
    Batches,
    matrix_to_lists,
    map_batches,
    slice_batches,
    small_batches,
)
from dimlake.llm.columns import Carried, null_to_empty
from dimlake.llm.inbox import TASK_COLUMN, Inbox
from dimlake.llm.minhash import MinHash
from dimlake.operators.graph import connected_components
from dimlake.operators.joins import lookup_join
from dimlake.operators.keys import with_unique_key
from dimlake.workspace import Scratch, materialize

_SLICE_BYTES = 2 << 20

# The final pass is cheap enough once no neighbourhood has more non-core blocks (n_loose) than this.
_SMALL_BUCKET_MAX_BLOCKS = 8


def find_near_duplicates(
    docs: DataFrame, minhash: MinHash = MinHash(), block_size: int = 512
) -> DataFrame:
    """Add ``n_shingles``, ``component_id`` and ``kept`` to rows of integer ``doc_id`` and ``text``.

    ``component_id`` is the smallest id in a connected component of similar texts, and the document
    with that id is ``kept``. Every edge is verified on the full shingle sets.

    A text that is null or has no words matches nothing, and long texts are never truncated. Each
    row is evaluated on its own text, so duplicate rows get identical results. A null id never
    represents a component, and is kept only if the component has no non-null id. Empty input gives
    empty output. Other columns pass through, unless a result column has the same name.

    Args:
        block_size: A task compares at most about twice this many texts, and fewer if they are long.
    """
    carried = Carried(docs)
    doc_id = carried["doc_id"]
    text = null_to_empty(carried["text"])
    keyed = carried.frame.withColumn("key", F.unhex(F.sha2(text, 256)))
    texts = keyed.select(doc_id.cast("long").alias("id"), "key", text.alias("text"))

    with Scratch(docs.sparkSession) as scratch, small_batches(docs.sparkSession):
        nodes = scratch.materialize(_deduplicate_texts(texts, minhash))
        labelled = _ComponentSearch(
            nodes, texts.drop("id"), minhash, block_size, scratch
        ).run()
        component_ids = labelled.groupBy("label").agg(F.min("id").alias("name"))
        node_components = lookup_join(
            labelled.select("node", "label"), component_ids, ["label"]
        )
        joined = nodes.join(node_components, "node", "left")
        components_by_key = joined.select(
            "key", "n_shingles", F.coalesce("name", "id").alias("name")
        )
        components_by_key = materialize(components_by_key)

    component_id = F.when(F.col("n_shingles") > 0, F.col("name")).otherwise(doc_id)
    result = lookup_join(
        keyed.withColumn("id", doc_id), components_by_key, ["key"], spread_by="id"
    )
    result = result.withColumns(
        {"component_id": component_id, "kept": doc_id.eqNullSafe(component_id)}
    )
    return carried.restore(result, "n_shingles", "component_id", "kept")


def _deduplicate_texts(texts: DataFrame, minhash: MinHash) -> DataFrame:
    """Return one ``node`` per ``key``, with its minimum ``id``, a task that read it, and its sketch."""
    sketch_columns = {
        "n_shingles": "long",
        "signature": "array<long>",
        "buckets": "array<long>",
    }
    columns = {"id": "long", "key": "binary", TASK_COLUMN: "long", **sketch_columns}
    schema = ", ".join(f"{name} {dtype}" for name, dtype in columns.items())
    sketches = map_batches(texts, partial(_compute_sketches, minhash), schema)
    deduplicated = sketches.groupBy("key").agg(
        F.min("id").alias("id"),
        F.min(TASK_COLUMN).alias(TASK_COLUMN),
        *(F.first(x).alias(x) for x in sketch_columns),
    )
    return with_unique_key(deduplicated, "node")


def _compute_sketches(minhash: MinHash, batches: Batches) -> Batches:
    for batch in slice_batches(batches, "text", _SLICE_BYTES):
        shingle_sets = minhash.shingle_sets(batch["text"])
        min_hashes = minhash.minima(shingle_sets)
        yield pa.record_batch(
            {
                "id": batch["id"],
                "key": batch["key"],
                TASK_COLUMN: [TaskContext.get().partitionId()] * len(batch),
                "n_shingles": [len(shingles) for shingles in shingle_sets],
                "signature": matrix_to_lists(minhash.signatures(min_hashes)),
                "buckets": matrix_to_lists(minhash.bands(min_hashes)),
            }
        )


class _ComponentSearch:
    """Merges the candidates' component labels until no bucket can produce another edge."""

    def __init__(
        self,
        nodes: DataFrame,
        texts: DataFrame,
        minhash: MinHash,
        block_size: int,
        scratch: Scratch,
    ):
        self._minhash = minhash
        self._block_size = block_size
        self._scratch = scratch

        nodes = nodes.filter(F.col("n_shingles") > 0)
        entries = nodes.select("node", F.explode("buckets").alias("bucket"))
        self._entries = self._in_mixed_buckets(entries, label="node")
        self._candidates = scratch.materialize(
            nodes.drop("buckets")
            .join(self._entries.select("node").distinct(), "node")
            .withColumns(
                {"label": F.col("node"), "weight": tiles.weight(F.col("n_shingles"))}
            )
        )
        self._texts = _fetch_texts(
            texts, self._candidates.select(TASK_COLUMN, "key", "node"), scratch
        )
        self._candidates = self._candidates.select(
            "node", "id", "label", "weight", "signature"
        )

    def run(self) -> DataFrame:
        """Return the candidates, each with the ``label`` of its connected component."""
        checkpoint = self._scratch.materialize
        previous_cost = math.inf
        for seed in count():
            min_neighbourhoods = self._entries.groupBy("node").agg(
                F.min("home").alias("home")
            )
            members = checkpoint(min_neighbourhoods.join(self._candidates, "node"))
            self._merge(
                tiles.build_single_block_tiles(
                    members, self._block_size, seed, self._scratch
                )
            )

            labels = self._candidates.select("node", "label")
            entries = self._entries.select("node", "bucket").join(labels, "node")
            self._entries = self._in_mixed_buckets(checkpoint(entries), label="label")
            if self._entries.isEmpty():
                break
            neighbourhoods = self._entries.select("node", "home").distinct()
            members = checkpoint(neighbourhoods.join(self._candidates, "node"))
            plan = checkpoint(tiles.plan_blocks(members, self._block_size))

            n_non_core = F.col("n_loose")
            n_blocks = F.col("n_loose") + F.col("n_core")
            large_neighbourhoods = plan.filter(n_non_core > _SMALL_BUCKET_MAX_BLOCKS)
            cost = large_neighbourhoods.agg(F.sum(n_non_core * n_blocks)).first()[0]
            if not cost or cost > previous_cost / 2:
                if cost:
                    members = checkpoint(
                        self._without_loners(members, large_neighbourhoods)
                    )
                    plan = checkpoint(tiles.plan_blocks(members, self._block_size))
                self._merge(tiles.build_covering_tiles(members, plan))
                break
            previous_cost = cost
        return self._candidates

    def _in_mixed_buckets(self, entries: DataFrame, label: str) -> DataFrame:
        """Keep entries in buckets with multiple labels, adding the minimum label as ``home``."""
        label_bounds = F.min(label).alias("home"), F.max(label).alias("top")
        buckets = entries.groupBy("bucket").agg(*label_bounds)
        mixed_buckets = self._scratch.materialize(
            buckets.filter(F.col("home") < F.col("top")).drop("top")
        )
        entries = entries.select("node", "bucket")
        return self._scratch.materialize(
            lookup_join(entries, mixed_buckets, ["bucket"], "inner")
        )

    def _without_loners(
        self, members: DataFrame, large_neighbourhoods: DataFrame
    ) -> DataFrame:
        """Prune nodes that cannot have a match from large neighbourhoods.

        Members of these neighbourhoods often share only one long passage.
        """
        in_large, in_small = (
            lookup_join(members, large_neighbourhoods, ["home"], how)
            for how in ("semi", "anti")
        )
        texts = in_large.select("node", "label").distinct().join(self._texts, "node")
        linkable = tiles.find_linkable_nodes(texts, self._minhash, self._scratch)
        return in_small.unionByName(in_large.join(linkable, "node", "semi"))

    def _merge(self, tiled: DataFrame) -> None:
        edges = tiles.find_verified_edges(tiled, self._texts, self._minhash)
        label_mapping = connected_components(edges).toDF("label", "merged")
        relabelled = lookup_join(
            self._candidates, label_mapping, ["label"], spread_by="node"
        )
        relabelled = relabelled.withColumn("label", F.coalesce("merged", "label")).drop(
            "merged"
        )
        self._candidates = self._scratch.materialize(relabelled)


def _fetch_texts(texts: DataFrame, requests: DataFrame, scratch: Scratch) -> DataFrame:
    """Return ``node`` and ``text`` for the requested keys, via the tasks that first read them."""
    inbox = Inbox.send(requests, scratch.new_path())
    fetched = scratch.materialize(
        map_batches(
            texts, partial(_select_requested_texts, inbox), "node long, text string"
        )
    )
    if fetched.count() == requests.count():
        return fetched
    # The input was partitioned differently on this read, so fall back to a join on the key.
    joined = lookup_join(texts, requests.drop(TASK_COLUMN), ["key"], "inner")
    return scratch.materialize(joined.select("node", "text").dropDuplicates(["node"]))


def _select_requested_texts(inbox: Inbox, batches: Batches) -> Batches:
    pending = inbox.read(TaskContext.get().partitionId())
    for batch in batches:
        indices = pc.index_in(pending["key"], batch["key"])
        nodes = pending["node"].filter(indices.is_valid())
        matched = pa.table(
            {"node": nodes, "text": pc.take(batch["text"], indices.drop_null())}
        )
        yield from matched.to_batches()
        pending = pending.filter(indices.is_null())
