"""Nearest-value lookups and fuzzy string joins that avoid all-pairs comparison within a key."""

from collections.abc import Sequence
from itertools import combinations, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimlake.functions.numbers import integer_divide
from dimlake.operators.joins import lookup_join
from dimlake.operators.ordered import with_last_seen, with_range_blocks
from dimlake.operators.selection import union_all
from dimlake.workspace import materialize

MAX_EDITS = 2
_NUM_SEGMENTS = 5

# Re-segmenting a probe costs about as much as comparing it with this many targets.
_CROWD = 100

# Minimum length of a common prefix or suffix worth stripping from a hot signature's strings.
_LONG_FRAME = 16


def with_nearest(
    probes: DataFrame,
    points: DataFrame,
    keys: Sequence[str],
    order_col: str,
    value_col: str,
) -> DataFrame:
    """Return ``value_col`` of the nearest same-key points ``below`` and ``above`` each probe.

    An exact match on ``order_col`` counts as both. Probes and points must each be unique on
    ``keys`` and ``order_col``; they are sorted together, then forward- and backward-filled.
    """
    merged = probes.select(*keys, order_col).unionByName(
        points.select(*keys, order_col, value_col), allowMissingColumns=True
    )
    df = with_range_blocks(merged, [*keys, order_col], "_range")
    block = F.col("_range")
    df = with_last_seen(df, keys, [F.asc(order_col)], block, value_col, "below")
    df = with_last_seen(df, keys, [F.desc(order_col)], -block, value_col, "above")
    return df.filter(F.col(value_col).isNull()).select(
        *keys, order_col, "below", "above"
    )


def edit_distance_join(
    probes: DataFrame,
    targets: DataFrame,
    keys: Sequence[str],
    probe_col: str,
    target_col: str,
    max_distance: int = MAX_EDITS,
) -> DataFrame:
    """Return distinct row pairs with equal keys and an edit ``distance`` up to ``max_distance``.

    Each target is split into five segments. Two edits affect at most two of them, so the other
    three appear unchanged in the probe: those before the edits as its prefix, those after as its
    suffix, and those between shifted by at most two positions. Rows are joined on a hash of these
    three (the signature) for each edit pattern, and only the resulting candidates are compared.
    There are no false negatives, and the number of signatures is independent of string length.

    For hot signatures shared by many targets, such as a long series with a common prefix, the
    process repeats on just the two differing segments, minus any long common prefix or suffix.
    """
    if not 0 <= max_distance <= MAX_EDITS:
        raise ValueError(f"max_distance must be between 0 and {MAX_EDITS}")
    segment_pairs = list(combinations(range(_NUM_SEGMENTS), 2))
    offsets = range(-max_distance, max_distance + 1)
    target_patterns = [(first, second, 0, 0) for first, second in segment_pairs]
    probe_patterns = [
        (first, second, shift, length_delta)
        for first, second in segment_pairs
        for shift in (offsets if second > first + 1 else [0])
        for length_delta in offsets
        if abs(shift) + abs(length_delta - shift) <= max_distance
    ]
    join_keys = ["_signature", *keys]
    probe_df = probes.withColumns({"_signature": F.lit(0), "_rest": F.col(probe_col)})
    target_df = targets.withColumns(
        {"_signature": F.lit(0), "_rest": F.col(target_col)}
    )
    candidates = []
    while True:
        probe_df = _with_signatures(probe_df, probe_patterns)
        target_df = materialize(_with_signatures(target_df, target_patterns))
        hot_keys = _find_hot_signatures(target_df, join_keys)
        cold_targets = (
            target_df
            if hot_keys is None
            else lookup_join(target_df, hot_keys, join_keys, "anti")
        )
        cold_targets = cold_targets.withColumnRenamed("_rest", "_other_rest")
        candidates.append(
            lookup_join(probe_df, cold_targets, join_keys, "inner", many_matches=True)
        )
        if hot_keys is None:
            break
        probe_df = _strip_common_affixes(
            lookup_join(probe_df, hot_keys, join_keys, "inner"), max_distance
        )
        probe_df = materialize(probe_df.distinct())
        target_df = _strip_common_affixes(
            lookup_join(target_df, hot_keys, join_keys, "inner"), 0
        )

    # Prefilter on the edited segments: much cheaper than the full strings, and prunes most pairs.
    pruned = union_all(candidates).filter(
        F.levenshtein("_rest", "_other_rest", max_distance) >= 0
    )
    return (
        pruned.drop("_signature", "_rest", "_other_rest")
        .withColumn(
            "distance",
            _bounded_edit_distance(F.col(probe_col), F.col(target_col), max_distance),
        )
        .filter(F.col("distance") >= 0)
        .distinct()
    )


def _bounded_edit_distance(left: Column, right: Column, max_distance: int) -> Column:
    """Build a generator expression that yields the edit distance, or -1 above ``max_distance``.

    Spark's ``levenshtein`` takes quadratic time even with a threshold, so the common prefix is
    skipped first.
    """
    min_length = F.least(F.length(left), F.length(right))

    def extend_prefix(prefix_length: Column, exponent: Column) -> Column:
        next_length = prefix_length + F.pow(2, exponent).cast("int")
        is_common = (next_length <= min_length) & right.startswith(
            F.left(left, next_length)
        )
        return F.when(is_common, next_length).otherwise(prefix_length)

    def compute_distance(prefix_length: Column) -> Column:
        return F.levenshtein(
            F.substr(left, prefix_length + 1),
            F.substr(right, prefix_length + 1),
            max_distance,
        )

    exponents = F.sequence(F.log2(min_length + 1).cast("int"), F.lit(4))
    return F.explode(
        F.transform(
            F.array(F.aggregate(exponents, F.lit(0), extend_prefix)), compute_distance
        )
    )


def _find_hot_signatures(
    targets: DataFrame, join_keys: Sequence[str]
) -> DataFrame | None:
    """Find signatures with so many targets that re-segmenting is cheaper than comparing each.

    ``_start`` and ``_end`` are the lengths of the common prefix and suffix that can be stripped.
    """
    frequent = (
        targets.groupBy(*join_keys)
        .count()
        .filter(F.col("count") > _CROWD)
        .drop("count")
    )
    if frequent.isEmpty():
        return None

    def common_prefix_length(text: Column) -> Column:
        bounds = (F.split(agg_fn(text), "") for agg_fn in (F.min, F.max))
        length = (
            F.array_position(F.zip_with(*bounds, lambda a, b: a.eqNullSafe(b)), False)
            - 1
        )
        return F.when(length >= _LONG_FRAME, length).otherwise(0).cast("int")

    frequent_targets = lookup_join(targets, materialize(frequent), join_keys, "semi")
    hot_keys = frequent_targets.groupBy(*join_keys).agg(
        F.count("*").alias("_count"),
        F.max(F.length("_rest")).alias("_length"),
        common_prefix_length(F.col("_rest")).alias("_start"),
        common_prefix_length(F.reverse("_rest")).alias("_end"),
    )
    # Each pass keeps 2/5 of the string and yields up to 4x the rows, so long strings cost more.
    stripped_length = F.col("_length") - F.col("_start") - F.col("_end")
    split_cost = _CROWD * (stripped_length / _NUM_SEGMENTS) ** 1.5
    should_split = (stripped_length > MAX_EDITS) & (F.col("_count") > split_cost)
    hot_keys = materialize(hot_keys.filter(should_split).drop("_count", "_length"))
    return None if hot_keys.isEmpty() else hot_keys


def _strip_common_affixes(df: DataFrame, max_edits: int) -> DataFrame:
    """Strip ``_start`` leading and ``_end`` trailing characters, once per shift the edits allow."""
    offsets = range(-max_edits, max_edits + 1)
    patterns = (
        f"struct({a}, {b})"
        for a in offsets
        for b in offsets
        if abs(a) + abs(b) <= max_edits
    )
    shifts = F.inline(F.expr(f"array({', '.join(patterns)})")).alias(
        "_start_by", "_end_by"
    )
    start = F.col("_start") + F.col("_start_by")
    end = F.col("_end") + F.col("_end_by")
    return (
        df.select("*", shifts)
        .filter("(_start > 0 OR _start_by = 0) AND (_end > 0 OR _end_by = 0)")
        .withColumn(
            "_rest", F.substr("_rest", start + 1, F.length("_rest") - start - end)
        )
        .drop("_start", "_end", "_start_by", "_end_by")
    )


def _with_signatures(df: DataFrame, patterns: Sequence[tuple[int, ...]]) -> DataFrame:
    """Hash the unedited segments of ``_rest`` into ``_signature``, once per edit pattern.

    The edited segments stay in ``_rest``. A pattern holds the indices of the two edited segments,
    the shift of those between them, and the change in length.
    """
    pattern_array = F.expr(
        "array(" + ", ".join(f"struct{pattern}" for pattern in patterns) + ")"
    )
    first, second, shift, length_delta = map(
        F.col, ("_first", "_second", "_shift", "_growth")
    )
    target_length = F.col("_length") - length_delta

    def segment_start(segment: Column) -> Column:
        return integer_divide(target_length * segment, _NUM_SEGMENTS).cast("int")

    suffix_start = segment_start(second + 1) + length_delta
    middle = [
        F.least(segment_start(segment) + shift, suffix_start)
        for segment in (first + 1, second)
    ]
    boundaries = [
        F.lit(0),
        segment_start(first),
        *middle,
        suffix_start,
        F.col("_length"),
    ]
    substrings = [
        F.substr("_rest", start + 1, end - start) for start, end in pairwise(boundaries)
    ]
    unedited = substrings[::2]
    edited = substrings[1::2]
    return (
        df.withColumn("_length", F.length("_rest"))
        .select(
            "*", F.inline(pattern_array).alias("_first", "_second", "_shift", "_growth")
        )
        .filter(target_length >= 0)
        .withColumns(
            {
                "_signature": F.xxhash64(
                    "_signature", target_length, first, second, *unedited
                ),
                "_rest": F.concat(*edited),
            }
        )
        .select(*df.columns)
    )
