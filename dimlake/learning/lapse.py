"""User churn prediction."""

from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimlake.analytics.measures import is_paid
from dimlake.functions.numbers import sum_where
from dimlake.functions.times import day_of
from dimlake.learning.classifier import with_predicted_probability
from dimlake.model.plays import PLAY_PAGE
from dimlake.operators.selection import drop_null_keys
from dimlake.workspace import materialize

# Pages that signal user satisfaction or dissatisfaction.
_PAGES_BY_SIGNAL = {
    "plays": (PLAY_PAGE,),
    "likes": ("Like", "AddToList"),
    "dislikes": ("Dislike",),
    "adverts": ("Advert",),
    "troubles": ("Error", "Help"),
    "downgrades": ("Downgrade", "ConfirmDowngrade"),
    "closings": ("CloseAccount",),
}


def predict_lapsed_users(
    events: DataFrame,
    cutoff: date,
    window_days: int = 28,
    training_days: int | None = None,
) -> DataFrame:
    """Predict each active user's ``risk`` of having no plays for ``window_days`` from ``cutoff``.

    Active users are those with a play in the ``window_days`` before the cutoff. A logistic
    regression is trained on a snapshot from ``window_days`` earlier, whose labels are known by the
    cutoff. Later events are used only to populate ``lapsed``, the actual outcome.

    Args:
        training_days: A shorter label window to train on when the log has too little history.
            ``risk`` is then the probability of no plays in that shorter window, and should only be
            used for ranking.
    """
    training_cutoff = cutoff - timedelta(days=training_days or window_days)
    features = _build_features(window_days)
    labeled_features = materialize(
        _aggregate_user_activity(events, cutoff, training_cutoff, window_days)
    ).withColumns({**features, "label": F.col("later_plays") == 0})
    scored = with_predicted_probability(
        labeled_features.filter(F.col("as_of") == cutoff),
        labeled_features.filter(F.col("as_of") == training_cutoff),
        list(features),
        LogisticRegression(regParam=0.01, maxIter=30),
        "risk",
    )
    return scored.select(
        "user_id",
        F.col("plays").alias("recent_plays"),
        F.col("label").alias("lapsed"),
        F.round("risk", 6).alias("risk"),
    )


def _aggregate_user_activity(
    events: DataFrame, cutoff: date, training_cutoff: date, window_days: int
) -> DataFrame:
    """Aggregate activity per ``as_of`` date for each user with plays in the prior ``window_days``."""
    conditions = {
        name: F.col("page").isin(*pages) for name, pages in _PAGES_BY_SIGNAL.items()
    }
    conditions["paid_plays"] = conditions["plays"] & is_paid()
    daily_counts = (
        drop_null_keys(events, "user_id", "ts")
        .groupBy("user_id", day_of(F.col("ts")).alias("day"))
        .agg(
            *(
                F.count_if(condition).alias(name)
                for name, condition in conditions.items()
            )
        )
    )
    days_ago = F.datediff("as_of", "day")
    has_plays = F.col("plays") > 0
    is_recent = days_ago.between(1, window_days)
    is_label_eligible = (F.col("day") < cutoff) | (F.col("as_of") == cutoff)
    return (
        daily_counts.withColumn("as_of", F.explode(F.lit([training_cutoff, cutoff])))
        .groupBy("user_id", "as_of")
        .agg(
            *(sum_where(is_recent, name).alias(name) for name in conditions),
            F.count_if(has_plays & is_recent).alias("active_days"),
            F.count_if(has_plays & days_ago.between(1, window_days // 2)).alias(
                "latest_days"
            ),
            F.count_if(
                has_plays & days_ago.between(window_days + 1, 2 * window_days)
            ).alias("earlier_days"),
            F.min(F.when(has_plays & is_recent, days_ago)).alias("idle_days"),
            sum_where(
                days_ago.between(1 - window_days, 0) & is_label_eligible, "plays"
            ).alias("later_plays"),
        )
        .filter(F.col("plays") > 0)
    )


def _build_features(window_days: int) -> dict[str, Column]:
    volume_cols = ("plays", "active_days", "latest_days", "earlier_days")
    rate_cols = ("likes", "dislikes", "adverts", "troubles", "paid_plays")
    return {
        **{f"log_{name}": F.log1p(name) for name in volume_cols},
        **{
            f"{name}_rate": F.col(name) / (F.col(name) + F.col("plays") + 5)
            for name in rate_cols
        },
        "idle_share": F.col("idle_days") / window_days,
        "downgraded": (F.col("downgrades") > 0).cast("double"),
        "closed": (F.col("closings") > 0).cast("double"),
    }
