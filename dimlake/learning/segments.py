"""Listener segmentation by time of day."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimlake.functions.numbers import integer_divide
from dimlake.model.plays import filter_plays
from dimlake.operators.selection import drop_null_keys
from dimlake.workspace import materialize, run_concurrently

# Six-hour buckets of the UTC day, starting at midnight.
DAY_PARTS = ("night", "morning", "afternoon", "evening")


def segment_listeners(
    events: DataFrame, n_segments: int = 4, n_init: int = 3
) -> DataFrame:
    """Return each listener's share of plays per day part and their k-means ``segment``.

    K-means can converge to a poor local optimum, so the best of ``n_init`` runs is used.
    Segments are numbered by their centroid's mean time of day, earliest first.
    """
    day_part = integer_divide(F.hour("ts"), 24 // len(DAY_PARTS))
    share_exprs = (
        (F.count_if(day_part == i) / F.count("*")).alias(name)
        for i, name in enumerate(DAY_PARTS)
    )
    plays = drop_null_keys(filter_plays(events), "user_id")
    shares = materialize(plays.groupBy("user_id").agg(*share_exprs))
    if len(shares.select(*DAY_PARTS).distinct().take(2)) < 2:
        return shares.withColumn("segment", F.lit(0))

    features_df = VectorAssembler(
        inputCols=list(DAY_PARTS), outputCol="features"
    ).transform(shares)
    fit_jobs = (
        partial(KMeans(k=n_segments, seed=n, tol=1e-3).fit, features_df)
        for n in range(n_init)
    )
    model = min(
        run_concurrently(events.sparkSession, *fit_jobs),
        key=lambda m: m.summary.trainingCost,
    )
    if len(model.clusterCenters()) < n_segments:
        # With few distinct points, the default two initialization steps can miss the rare ones.
        model = KMeans(k=n_segments, seed=0, tol=1e-3, initSteps=4 * n_segments).fit(
            features_df
        )

    mean_day_parts = [
        centroid.dot(range(len(DAY_PARTS))) for centroid in model.clusterCenters()
    ]
    cluster_order = sorted(range(len(mean_day_parts)), key=mean_day_parts.__getitem__)
    segment = (F.array_position(F.lit(cluster_order), F.col("prediction")) - 1).cast(
        "int"
    )
    return model.transform(features_df).select(
        *shares.columns, segment.alias("segment")
    )
