"""Detect personal data (PII) with format rules, then by bootstrapping from context patterns.

Emails, IP addresses, card and phone numbers are found by rule and serve as seeds. The surrounding
words become lexical patterns, and patterns and values form a bipartite graph. A pattern is trusted
if most of its values are, and a value is trusted if it occurs in a trusted pattern. Iterating, as
in Snowball (Agichtein and Gravano, 2000), finds identifiers that no rule covers.

The texts are read once and never shuffled. All steps are built-in expressions, joins and aggregates.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimlake.llm.columns import only
from dimlake.llm.mentions import KINDS, is_known, mentions
from dimlake.operators.joins import lookup_join
from dimlake.operators.keys import with_unique_key
from dimlake.workspace import Scratch, materialize


@dataclass(frozen=True)
class BootstrapConfig:
    """Settings for propagating trust from the seeds.

    Attributes:
        iterations: Maximum number of pattern-to-value hops between a seed and a discovered value.
        min_confidence: Minimum score for a pattern to be trusted. The score is the total confidence
            of its distinct values, divided by the sum of their count and ``prior``.
        prior: Smoothing term that keeps patterns with few values from being trusted.
        decay: A value's confidence as a fraction of its best pattern's score. Seeds have confidence 1.
    """

    iterations: int = 3
    min_confidence: float = 0.7
    prior: float = 2.0
    decay: float = 0.95


def find_personal_data(
    docs: DataFrame,
    seeds: DataFrame | None = None,
    settings: BootstrapConfig = BootstrapConfig(),
) -> DataFrame:
    """Return ``doc_id`` and the ``spans`` of personal data in ``text`` for each input row.

    A span has ``kind``, ``start`` and ``end`` (zero-based code point offsets, end exclusive). Spans
    are sorted by kind (email, ip, card, phone, identifier), then by start. Spans of the first four
    kinds may overlap each other. A discovered identifier is flagged wherever it occurs, even
    outside the patterns that detected it.

    A null or empty text has no spans, and long texts are never truncated. Patterns count distinct
    values, so duplicate rows add no evidence and get identical results. Ids may be null or
    duplicated, empty input gives empty output, and other columns are ignored.

    Args:
        seeds: Additional identifiers known to be personal data, in a ``value`` column.
    """
    docs = only(docs, "doc_id", "text")
    with Scratch(docs.sparkSession) as scratch:
        doc_mentions = docs.select("doc_id", mentions(F.col("text")).alias("mentions"))
        doc_mentions = scratch.materialize(with_unique_key(doc_mentions, "row"))
        exploded = doc_mentions.select("row", F.explode("mentions").alias("mention"))
        mention = F.col("mention")

        edges = exploded.select(
            F.explode("mention.contexts").alias("pattern"),
            "mention.value",
            is_known(mention).alias("is_seed"),
        )
        trusted_values = _find_trusted_values(edges, seeds, settings, scratch)

        candidates = exploded.filter(~is_known(mention)).select(
            "row", "mention.value", _mention_to_span(mention)
        )
        discovered = lookup_join(candidates, trusted_values, ["value"], "semi").groupBy(
            "row"
        )
        discovered = discovered.agg(F.sort_array(F.collect_list("span")).alias("added"))
        known_spans = F.transform(F.filter("mentions", is_known), _mention_to_span)
        spans = F.concat("known", F.coalesce("added", F.array()))
        joined = doc_mentions.select("row", "doc_id", known_spans.alias("known")).join(
            discovered, "row", "left"
        )
        return materialize(joined.select("doc_id", spans.alias("spans")))


def format_spans(spans: Column) -> Column:
    """Format spans as a comma-separated list of ``kind:start:end``."""
    fields = ("kind", "start", "end")
    parts = F.transform(
        spans, lambda s: F.concat_ws(":", *(s[f].cast("string") for f in fields))
    )
    return F.array_join(parts, ",")


def _mention_to_span(mention: Column) -> Column:
    kind_name = F.lit([kind.name for kind in KINDS])[mention["kind"]]
    bounds = (mention[field].alias(field) for field in ("start", "end"))
    return F.struct(kind_name.alias("kind"), *bounds).alias("span")


def _find_trusted_values(
    edges: DataFrame,
    seeds: DataFrame | None,
    settings: BootstrapConfig,
    scratch: Scratch,
) -> DataFrame:
    """Return the caller's seeds and each ``value`` reached by propagating trust along the edges."""
    edges = edges.groupBy("pattern", "value").agg(F.bool_or("is_seed").alias("is_seed"))
    edges = scratch.materialize(edges)
    if seeds is None:
        return _propagate_trust(edges, settings, scratch)
    seeds = scratch.materialize(seeds.select(F.col("value").cast("string")).distinct())
    seeded_edges = lookup_join(
        edges, seeds.withColumn("listed", F.lit(True)), ["value"]
    )
    seeded_edges = seeded_edges.withColumn("is_seed", F.coalesce("listed", "is_seed"))
    return _propagate_trust(seeded_edges, settings, scratch).union(seeds)


def _propagate_trust(
    edges: DataFrame, settings: BootstrapConfig, scratch: Scratch
) -> DataFrame:
    # Seeds never change, so count them once. Prune patterns that contain only seeds, or that have
    # too few values to ever reach min_confidence.
    n_values = F.col("n_values")
    n_seeds = F.col("n_seeds")
    patterns = scratch.materialize(
        edges.groupBy("pattern")
        .agg(F.count("*").alias("n_values"), F.count_if("is_seed").alias("n_seeds"))
        .filter(n_values / (n_values + settings.prior) >= settings.min_confidence)
        .filter(n_seeds < n_values)
    )
    non_seed_edges = edges.filter(~F.col("is_seed")).select("pattern", "value")
    non_seed_edges = scratch.materialize(
        lookup_join(non_seed_edges, patterns, ["pattern"], "inner")
    )

    def score_values(pattern_support: DataFrame) -> DataFrame:
        score = (n_seeds + F.col("support")) / (n_values + settings.prior)
        trusted_patterns = pattern_support.select("pattern", score.alias("score"))
        trusted_patterns = trusted_patterns.filter(
            F.col("score") >= settings.min_confidence
        )
        # Decimal sums are order-independent, so results at the threshold are deterministic.
        confidence = (
            (F.max("score") * settings.decay).cast("decimal(10, 9)").alias("confidence")
        )
        trusted_edges = lookup_join(
            non_seed_edges.select("pattern", "value"),
            trusted_patterns,
            ["pattern"],
            "inner",
        )
        return scratch.materialize(trusted_edges.groupBy("value").agg(confidence))

    values = score_values(patterns.withColumn("support", F.lit(0)))
    for _ in range(settings.iterations - 1):
        by_pattern = lookup_join(non_seed_edges, values, ["value"], "inner").groupBy(
            *patterns.columns
        )
        values = score_values(
            scratch.materialize(by_pattern.agg(F.sum("confidence").alias("support")))
        )
    return values.select("value")
