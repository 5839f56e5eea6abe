"""Classifier trained on review labels to match a logged artist, title and length to a song."""

from datetime import date

from pyspark.ml.classification import RandomForestClassifier
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimlake.functions.numbers import finite_or_null, lenient_cast
from dimlake.functions.text import clean_text, normalize_case
from dimlake.functions.times import time_literal
from dimlake.learning.classifier import with_predicted_probability
from dimlake.operators.joins import lookup_join
from dimlake.operators.selection import distinct_rows, drop_null_keys
from dimlake.workspace import materialize, get_shuffle_partitions

# Version or featured-artist suffix: "Title (Live)", "Title - Radio Edit", "Artist feat. Other".
_SUFFIX_PATTERN = r"(?s)\s(?:[(\[]|-\s|FEAT\b).*"
_SEPARATOR_PATTERN = r"[^\p{L}\p{N}]+"

# Sentinel that trees can split on to distinguish a missing distance from a large one.
_MISSING_VALUE = -1.0


def learned_song_matcher(
    reviews: DataFrame, catalog: DataFrame, cutoff: date
) -> DataFrame:
    """Train on reviews labeled before ``cutoff`` and score all remaining candidate matches.

    Fits a random forest on artist, title and duration distances. If a song has conflicting
    catalog records, each feature takes the minimum distance across them.
    """
    label = F.when(F.col("reviewed_at") < time_literal(cutoff), F.col("is_match"))
    candidates = reviews.select(
        "review_id",
        "song_id",
        label.alias("label"),
        clean_text(F.col("song_id")).alias("song_key"),
        _normalize_text("artist").alias("logged_artist"),
        _normalize_text("song").alias("logged_title"),
        lenient_cast(F.col("length"), "double").alias("length"),
    )
    feature_exprs = {
        **_text_distance_features("artist"),
        **_text_distance_features("title"),
        "seconds_apart": finite_or_null(
            F.abs(_positive_or_null("length") - _positive_or_null("duration"))
        ),
    }
    # Edit distance is CPU-heavy relative to the data size, so repartition for full parallelism.
    n_partitions = get_shuffle_partitions(reviews.sparkSession)
    features_df = materialize(
        lookup_join(
            candidates, _song_variants(catalog), ["song_key"], many_matches=True
        )
        .repartition(
            n_partitions, "review_id", "listed_artist", "listed_title", "duration"
        )
        .groupBy("review_id", "song_id", "label")
        .agg(
            *(
                F.min(expr).cast("double").alias(name)
                for name, expr in feature_exprs.items()
            )
        )
        .fillna(_MISSING_VALUE, list(feature_exprs))
    )

    # The forest samples rows by position, so partition and sort by id for reproducible training.
    train_df = drop_null_keys(features_df, "label")
    train_df = train_df.repartition(n_partitions, "review_id").sortWithinPartitions(
        "review_id"
    )
    forest = RandomForestClassifier(
        numTrees=30,
        maxDepth=7,
        maxBins=64,
        minInstancesPerNode=3,
        featureSubsetStrategy="0.5",
        seed=1,
    )
    scored_df = with_predicted_probability(
        features_df.filter(F.col("label").isNull()),
        train_df,
        list(feature_exprs),
        forest,
        "probability",
    )
    return scored_df.select(
        "review_id",
        "song_id",
        "probability",
        (F.col("probability") >= 0.5).alias("predicted"),
    )


def _song_variants(catalog: DataFrame) -> DataFrame:
    """Return each song's catalog records, deduplicated on the comparison fields."""
    fields = {
        "listed_artist": _normalize_text("artist_name"),
        "listed_title": _normalize_text("title"),
        "duration": _positive_or_null("duration"),
    }
    songs = drop_null_keys(catalog, "song_id").withColumns(
        {"song_key": F.col("song_id"), **fields}
    )
    return materialize(distinct_rows(songs, "song_key", *fields))


def _normalize_text(col_name: str) -> Column:
    """Collapse whitespace, trim and convert to upper case."""
    return normalize_case(clean_text(F.regexp_replace(col_name, r"\s+", " ")))


def _positive_or_null(col_name: str) -> Column:
    return F.when(F.col(col_name) > 0, F.col(col_name))


def _text_distance_features(field: str) -> dict[str, Column]:
    """Build distance features between the logged and catalog text; 0 means no difference."""
    texts = F.col(f"logged_{field}"), F.col(f"listed_{field}")
    alphanumeric = [F.regexp_replace(text, _SEPARATOR_PATTERN, "") for text in texts]
    without_suffix = [F.regexp_replace(text, _SUFFIX_PATTERN, "") for text in texts]
    core_texts = [
        F.regexp_replace(text, _SEPARATOR_PATTERN, "") for text in without_suffix
    ]
    digits = [F.regexp_replace(text, r"\D+", "") for text in texts]
    return {
        f"{field}_edit_share": _edit_share(*alphanumeric),
        f"{field}_core_edit_share": _edit_share(*core_texts),
        f"{field}_length_gap": F.abs(
            F.length(alphanumeric[0]) - F.length(alphanumeric[1])
        ),
        f"{field}_digits_differ": (digits[0] != digits[1]).cast("int"),
    }


def _edit_share(left: Column, right: Column) -> Column:
    return F.levenshtein(left, right) / F.greatest(
        F.length(left), F.length(right), F.lit(1)
    )
