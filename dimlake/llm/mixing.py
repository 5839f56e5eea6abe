"""Mix sources to target weights, using weighted sampling without replacement.

Mixing takes four steps: :func:`compute_source_sizes`, assigning each source a ``weight`` (manually
or via :func:`with_cycled_weights`), :func:`with_targets`, and :func:`sample_to_targets`. Sources
stay in a DataFrame throughout, so there can be millions of them. Null is treated as its own source.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimlake.llm.columns import Carried, only, null_to_empty, words
from dimlake.llm.totals import with_preceding_totals
from dimlake.operators.joins import lookup_join
from dimlake.workspace import Scratch, materialize

_MIN_QUALITY = 1e-9
_UNIFORM_BITS = 52


def with_size_and_quality(docs: DataFrame) -> DataFrame:
    """Add ``size``, the word count of ``text``, and ``quality``, its fraction of prose characters.

    A null or empty text has size 0 and a null quality.
    """
    carried = Carried(docs)
    text = null_to_empty(carried["text"])
    prose = F.regexp_replace(text, r"[#*$%&|<>!=~^]+", "")
    metrics = {
        "size": F.size(words(text)).cast("long"),
        "quality": F.try_divide(F.length(prose), F.length(text)),
    }
    return carried.restore(carried.frame.withColumns(metrics), *metrics)


def compute_source_sizes(docs: DataFrame) -> DataFrame:
    """Sum ``size`` per ``source`` as ``source_size``, treating null or negative sizes as 0."""
    sizes = only(docs, "source", "size")
    return sizes.groupBy("source").agg(
        F.sum(_clamp_non_negative(F.col("size"))).alias("source_size")
    )


def with_cycled_weights(sources: DataFrame, weight_cycle: Sequence[float]) -> DataFrame:
    """Return ``source``, ``source_size`` and a ``weight`` from ``weight_cycle``.

    Weights are assigned round-robin in source name order, with null last.
    """
    weights = F.lit([float(weight) for weight in weight_cycle])
    with Scratch(sources.sparkSession) as scratch:
        sizes = sources.select("source", "source_size")
        ranked = with_preceding_totals(
            sizes, [F.asc_nulls_last("source")], scratch, rank=F.lit(1)
        )
        weight = weights[(F.col("rank") % len(weight_cycle)).cast("int")]
        return materialize(ranked.select(*sizes.columns, weight.alias("weight")))


def with_targets(
    sources: DataFrame, share: float = 1.0, max_epochs: float = 3.0
) -> DataFrame:
    """Return ``source``, ``source_size`` and a ``target`` size allocated by ``weight``.

    The budget is ``share`` of the total size. Each target is capped at ``max_epochs`` times its
    source size. The excess is redistributed to the other sources by weight, or left unallocated if
    all are capped. A source with a null or non-positive weight gets a target of 0.
    """
    size = F.col("source_size")
    weight = F.col("weight")
    cap = F.col("source_size") * max_epochs
    sources = sources.select(
        "source",
        _clamp_non_negative(size).alias("source_size"),
        F.greatest(F.nanvl(weight.cast("double"), F.lit(0.0)), F.lit(0.0)).alias(
            "weight"
        ),
    )
    total_size, total_weight = sources.agg(F.sum(size), F.sum(weight)).fillna(0).first()

    # Water-filling: sources reach their caps in this order. For each source, assume the preceding
    # ones are capped and compute the remaining budget per unit of remaining weight. The highest
    # such rate is the one that allocates the whole budget.
    with Scratch(sources.sparkSession) as scratch:
        running_totals = with_preceding_totals(
            sources.filter(weight > 0),
            [cap / weight],
            scratch,
            spent=cap,
            served=weight,
        )
        remaining_weight = F.greatest(total_weight - F.col("served"), weight)
        rate = (
            running_totals.agg(
                F.max((total_size * share - F.col("spent")) / remaining_weight)
            ).first()[0]
            or 0.0
        )
    return sources.select(
        "source", "source_size", F.least(weight * rate, cap).alias("target")
    )


def sample_to_targets(docs: DataFrame, targets: DataFrame, seed: int = 0) -> DataFrame:
    """Add ``source_size``, ``target`` and ``copies``, the number of times a document is sampled.

    ``docs`` needs ``doc_id``, ``source``, ``size`` and ``quality``. Each source first contributes
    as many full epochs as fit its target. The remainder is sampled following Efraimidis and
    Spirakis (2006): each document gets an exponential key divided by its quality, and documents are
    selected in key order while that brings the total closer to the target. A source therefore
    misses its target by at most half a document. Keys are hashes of ``doc_id`` and ``seed``, so
    reruns and retries are deterministic. Only keys and sizes are sorted; each document is then
    compared with its source's cutoff key.

    Null or negative sizes count as 0, and documents with null or non-positive quality are sampled
    last. Rows with the same key, such as duplicate rows or null ids, are sampled together as one
    document. A source with no words or no target yields no copies, and empty input gives empty
    output. Other columns pass through, unless a result column has the same name.
    """
    carried = Carried(docs)
    keyed = carried.frame.withColumns(
        {
            "group": _null_safe_join_key(carried["source"]),
            "draw": _exponential_key(carried["doc_id"], carried["quality"], seed),
        }
    )
    size = F.col("source_size")
    target = F.col("target")
    epochs = F.zeroifnull(F.floor(F.try_divide(target, size)))
    plan = targets.select(
        _null_safe_join_key(F.col("source")).alias("group"),
        size,
        target,
        epochs.alias("epochs"),
        (target - epochs * size).alias("rest"),
    )

    with Scratch(docs.sparkSession) as scratch:
        size_sum = F.sum(_clamp_non_negative(carried["size"]))
        sizes_by_key = keyed.groupBy("group", "draw").agg(size_sum.alias("n"))
        running_totals = with_preceding_totals(
            sizes_by_key, ["draw"], scratch, ["group"], before=F.col("n")
        )
        cutoffs = (
            lookup_join(
                running_totals, plan.select("group", "rest"), ["group"], "inner"
            )
            .filter(F.col("before") + F.col("n") / 2 < F.col("rest"))
            .groupBy("group")
            .agg(F.max("draw").alias("last_draw"))
        )
        plan = materialize(plan.join(cutoffs, "group", "left"))

    extra_copy = F.when(F.col("draw") <= F.col("last_draw"), 1).otherwise(0)
    sampled = lookup_join(keyed, plan, ["group"], spread_by="draw")
    sampled = sampled.withColumn(
        "copies", (F.zeroifnull("epochs") + extra_copy).cast("int")
    )
    return carried.restore(sampled, "source_size", "target", "copies")


def explode_copies(sampled: DataFrame) -> DataFrame:
    """Repeat each row ``copies`` times, numbering the copies with a zero-based ``epoch``."""
    carried = Carried(sampled)
    epochs = F.posexplode(F.array_repeat(F.lit(True), carried["copies"])).alias(
        "epoch", "_taken"
    )
    return carried.restore(carried.frame.select("*", epochs), "epoch")


def _exponential_key(doc_id: Column, quality: Column, seed: int) -> Column:
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), doc_id), 64 - _UNIFORM_BITS)
    uniform = (bits + 0.5) / float(1 << _UNIFORM_BITS)
    rate = F.greatest(F.nanvl(quality.cast("double"), F.lit(0.0)), F.lit(_MIN_QUALITY))
    return -F.log(uniform) / rate


def _null_safe_join_key(source: Column) -> Column:
    """Build a non-null join key that distinguishes a null source from an empty string."""
    return null_to_empty(F.concat(F.lit("="), source.cast("string")))


def _clamp_non_negative(size: Column) -> Column:
    return F.greatest(size.cast("long"), F.lit(0))
