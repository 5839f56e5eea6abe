"""Top-k item neighbors by exact Jaccard similarity of group membership.

A group's pair count is quadratic in its width (number of items), so the strategy depends on the
width. No group is truncated:

* The widest group becomes a flag on its items. Pairs that co-occur only there fall below the
  minimum overlap, so it just adds one to the count of pairs found elsewhere.
* Other wide groups are never exploded into pairs. Items are hashed into blocks, and each block
  pair (a cell) is a small sparse matrix product that emits only each item's top neighbors.
* Narrow groups produce a bounded number of pairs per row, so co-occurrences are counted directly.

Items first get ids in sort order, so pairs hold integers and ties break as on the original values.
"""

import math
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimlake.operators.joins import join_lookups, lookup_join
from dimlake.operators.keys import with_sequential_key
from dimlake.operators.selection import distinct_rows, drop_null_keys, top_per_key
from dimlake.workspace import materialize, get_shuffle_partitions

_ROWS_PER_CELL = 2_000_000
_PRODUCTS_PER_STEP = 1_000_000


def top_k_by_overlap(
    df: DataFrame,
    item_col: str,
    group_col: str,
    k: int,
    min_shared: int = 2,
    max_narrow_width: int = 256,
) -> DataFrame:
    """Return each item's top ``k`` neighbors among those sharing at least ``min_shared`` groups.

    The output columns are ``item``, ``position``, ``other``, ``shared`` and ``jaccard``; ties go to
    the smaller ``other``. Groups of up to ``max_narrow_width`` items count as narrow, which affects
    performance only.
    """
    item_groups = (
        drop_null_keys(df, item_col, group_col)
        .select(item_col, group_col)
        .toDF("item", "group")
    )
    members = materialize(distinct_rows(item_groups, "item", "group"))
    wide_groups = materialize(
        members.groupBy("group")
        .agg(F.count("*").alias("width"))
        .where(F.col("width") > max_narrow_width)
    )
    widest_groups = wide_groups.orderBy(F.desc("width"), "group").take(2)
    flagged_groups = widest_groups[:1] if min_shared > 1 else []
    in_flagged = F.col("group").isin([row.group for row in flagged_groups])
    in_wide = F.col("width").isNotNull() & ~in_flagged

    members = lookup_join(members, wide_groups, ["group"])
    items = members.groupBy("item").agg(
        F.count("*").alias("size"),
        F.bool_or(in_flagged).alias("flag"),
        F.bool_or(in_wide).alias("in_wide"),
    )
    items = materialize(items.where(F.col("size") >= min_shared))
    items = materialize(with_sequential_key(items, "number", [F.col("item")]))
    members = lookup_join(members, items, ["item"], "inner").withColumn(
        "item", F.col("number")
    )

    pair_counts = _count_narrow_cooccurrences(members.where(F.col("width").isNull()))
    if len(widest_groups) == len(flagged_groups):
        neighbors = _get_fully_counted_pairs(pair_counts, min_shared)
    else:
        # Unflagged wide groups exist, so a pair's count may be partial if both items are in one.
        is_partial = F.col("a_in_wide") & F.col("b_in_wide")
        pair_counts = materialize(
            pair_counts.where(is_partial | (F.col("shared") >= min_shared))
        )
        neighbors = _get_fully_counted_pairs(
            pair_counts.where(~is_partial), min_shared
        ).unionByName(
            _top_k_wide_pairs(
                members.where(in_wide), pair_counts.where(is_partial), k, min_shared
            )
        )
    top_neighbors = top_per_key(neighbors, ["item"], [F.desc("jaccard"), "other"], k)
    name_lookups = [
        items.select("number", "item").toDF(side, f"{side}_name")
        for side in ("item", "other")
    ]
    return join_lookups(top_neighbors, name_lookups).selectExpr(
        "item_name AS item", "position", "other_name AS other", "shared", "jaccard"
    )


def _count_narrow_cooccurrences(members: DataFrame) -> DataFrame:
    """Count the groups shared by each item pair; item columns are prefixed "a_" and "b_"."""
    fields = ["item", "size", "flag", "in_wide"]
    # Pin the partition count because shuffle statistics do not account for the later explode.
    return (
        members.repartition(get_shuffle_partitions(members.sparkSession), "group")
        .groupBy("group")
        .agg(F.sort_array(F.collect_list(F.struct(*fields))).alias("members"))
        .select("members", F.posexplode("members").alias("n_smaller", "b"))
        .select(F.explode(F.slice("members", 1, F.col("n_smaller"))).alias("a"), "b")
        .groupBy(
            *(
                F.col(side)[field].alias(f"{side}_{field}")
                for side in "ab"
                for field in fields
            )
        )
        .count()
        .withColumn(
            "shared", F.col("count") + (F.col("a_flag") & F.col("b_flag")).cast("int")
        )
    )


def _get_fully_counted_pairs(pair_counts: DataFrame, min_shared: int) -> DataFrame:
    """Score, in both directions, pairs that can share no wide group other than the flagged one."""
    shared = F.col("shared")
    return pair_counts.where(shared >= min_shared).select(
        F.stack(F.lit(2), "a_item", "b_item", "b_item", "a_item").alias(
            "item", "other"
        ),
        shared,
        (shared / (F.col("a_size") + F.col("b_size") - shared)).alias("jaccard"),
    )


def _top_k_wide_pairs(
    members: DataFrame, pair_counts: DataFrame, k: int, min_shared: int
) -> DataFrame:
    """Return each item's top neighbors per block, combining wide groups and narrow-group counts."""
    members = materialize(members)
    min_cells = max(
        get_shuffle_partitions(members.sparkSession),
        4 * pair_counts.count() / _ROWS_PER_CELL,
    )
    num_blocks = math.ceil(
        max(math.sqrt(min_cells), 2 * members.count() / _ROWS_PER_CELL)
    )

    def get_block(item_col: str) -> Column:
        return F.pmod(F.xxhash64(item_col), num_blocks)

    def make_entry(
        query_block: Column, candidate_block: Column, is_query: bool, prefix: str = ""
    ) -> Column:
        item_fields = (
            F.col(prefix + name).alias(name) for name in ("item", "size", "flag")
        )
        cell = query_block * num_blocks + candidate_block
        return F.struct(
            cell.alias("cell"), F.lit(is_query).alias("seeks"), *item_fields
        )

    # Replicate each member for every block its group spans, once as query and once as candidate.
    group_blocks = materialize(
        members.groupBy("group").agg(F.collect_set(get_block("item")).alias("blocks"))
    )
    replicated = lookup_join(members, group_blocks, ["group"]).withColumn(
        "there", F.explode("blocks")
    )
    own_block = get_block("item")
    other_block = F.col("there")
    group_entries = replicated.select(
        F.inline(
            F.array(
                make_entry(own_block, other_block, True),
                make_entry(other_block, own_block, False),
            )
        ),
        F.to_json(F.struct("group")).alias("link"),
        F.lit(1).alias("count"),
    )

    # Treat each pair's narrow-group co-occurrences as an extra two-item group, weighted by count.
    a_block = get_block("a_item")
    b_block = get_block("b_item")
    entries = [
        make_entry(a_block, b_block, True, "a_"),
        make_entry(a_block, b_block, False, "b_"),
    ]
    entries += [
        make_entry(b_block, a_block, True, "b_"),
        make_entry(b_block, a_block, False, "a_"),
    ]
    pair_entries = pair_counts.select(
        F.inline(F.array(*entries)),
        F.to_json(F.array("a_item", "b_item")).alias("link"),
        "count",
    )

    return (
        group_entries.unionByName(pair_entries)
        .repartition(get_shuffle_partitions(members.sparkSession), "cell")
        .groupBy("cell")
        .applyInPandas(
            _make_block_multiplier(k, min_shared, _PRODUCTS_PER_STEP),
            "item bigint, other bigint, shared bigint, jaccard double",
        )
    )


def _make_block_multiplier(
    k: int, min_shared: int, batch_size: int
) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """Build the function that scores a block pair, as a closure so executors don't need dimlake."""

    def count_cooccurrences(
        queries: pd.DataFrame, candidate_ids: np.ndarray, num_items: int
    ) -> tuple:
        """Pair each query with its slice of ``candidate_ids``; return sorted pairs and counts."""
        ids, start, n, weight = (
            queries[name].to_numpy() for name in ("id", "start", "n", "count")
        )
        indices = np.repeat(start - (n.cumsum() - n), n) + np.arange(n.sum())
        pairs, inverse = np.unique(
            np.repeat(ids * num_items, n) + candidate_ids[indices], return_inverse=True
        )
        return *np.divmod(pairs, num_items), np.bincount(
            inverse, np.repeat(weight, n)
        ).astype("int64")

    def find_top_neighbors(pdf: pd.DataFrame) -> pd.DataFrame:
        ids, items = pd.factorize(pdf["item"], sort=True)
        pdf = pdf.assign(id=ids, link=pd.factorize(pdf["link"])[0])
        item_stats = pdf.drop_duplicates("id").sort_values("id")
        size = item_stats["size"].to_numpy()
        flag = item_stats["flag"].to_numpy()

        queries, candidates = pdf[pdf.seeks].sort_values("id"), pdf[
            ~pdf.seeks
        ].sort_values("link")
        start, end = (
            candidates.link.searchsorted(queries.link, side)
            for side in ("left", "right")
        )
        queries = queries.assign(start=start, n=end - start)
        # Process query items in batches to bound memory usage.
        batch_ids = (
            queries.n.cumsum().groupby(queries.id).transform("max") // batch_size
        )

        results = []
        for _, batch in queries.groupby(batch_ids):
            a, b, shared = count_cooccurrences(
                batch, candidates.id.to_numpy(), len(items)
            )
            shared += flag[a] & flag[b]
            is_eligible = (a != b) & (shared >= min_shared)
            a = a[is_eligible]
            b = b[is_eligible]
            shared = shared[is_eligible]
            jaccard = shared / (size[a] + size[b] - shared)
            top = np.lexsort((-jaccard, a))[np.arange(len(a)) - a.searchsorted(a) < k]
            pairs = {"item": items[a[top]], "other": items[b[top]]}
            results.append(
                pd.DataFrame({**pairs, "shared": shared[top], "jaccard": jaccard[top]})
            )
        return pd.concat(results)

    return find_top_neighbors
