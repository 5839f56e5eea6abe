"""Find heavy hitters in a single pass, without shuffling the keys."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Per-task sketches are first merged into this many groups, so no single task merges them all.
_MERGE_GROUPS = 256


def find_frequent_keys(df: DataFrame, keys: Sequence[str], support: float) -> DataFrame:
    """Find keys with relative frequency >= ``support``, with ``approx_rows`` and ``total_rows``.

    Each task keeps a fixed-size Misra-Gries sketch, sized so that the count error is below
    ``support / 4`` of all rows. Filtering at ``0.75 * support`` therefore returns every frequent
    key and no key with a frequency below ``support / 2``.
    """
    key = F.struct(*keys)
    sketch_size = F.lit(math.ceil(12 / support))
    top_k = F.lit(math.ceil(2 / support))
    sketches = (
        df.select(F.to_json(key).alias("key"), F.spark_partition_id().alias("task"))
        .groupBy(F.col("task") % _MERGE_GROUPS)
        .agg(
            F.call_function("approx_top_k_accumulate", F.col("key"), sketch_size).alias(
                "sketch"
            ),
            F.count("*").alias("rows"),
        )
    )
    # Spark cannot combine zero sketches, so group by a constant to get no rows on empty input.
    merged = sketches.groupBy(F.lit("all")).agg(
        F.call_function("approx_top_k_combine", F.col("sketch"), sketch_size).alias(
            "sketch"
        ),
        F.sum("rows").alias("total_rows"),
    )
    top_items = F.inline(
        F.call_function("approx_top_k_estimate", F.col("sketch"), top_k)
    )
    return (
        merged.select(top_items, "total_rows")
        .filter(F.col("count") >= F.col("total_rows") * (0.75 * support))
        .withColumn("key", F.from_json("item", df.select(*keys).schema))
        .select("key.*", F.col("count").alias("approx_rows"), "total_rows")
    )
