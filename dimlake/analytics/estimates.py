"""Low-cost approximate aggregations with known error bounds, using sketches and sampling."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimlake.analytics.measures import n_plays
from dimlake.functions.times import day_of, month_start, seconds_between, week_start
from dimlake.model.plays import MATCH_KEY, filter_plays, keyed_plays
from dimlake.operators.frequent import find_frequent_keys
from dimlake.operators.selection import drop_null_keys
from dimlake.sources.layout import Table

# HyperLogLog sketches of 2^14 buckets: at most 16 KB, with a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14
_QUANTILE_ACCURACY = 10_000

DAILY_LISTENERS = Table(
    "daily_listeners", "day date, n_plays bigint, listeners binary", key=("day",)
)


def approx_artist_listeners(facts: DataFrame) -> DataFrame:
    """Compute exact play counts and approximate distinct listeners per artist and month."""
    approx_listeners = F.hll_sketch_estimate(
        F.hll_sketch_agg("user_id", _HLL_LG_CONFIG_K)
    )
    return (
        drop_null_keys(facts, "artist_id")
        .groupBy("year", "month", "artist_id")
        .agg(n_plays(), approx_listeners.alias("approx_listeners"))
    )


def build_daily_listener_sketches(events: DataFrame) -> DataFrame:
    """Build ``DAILY_LISTENERS`` rows: a daily play count and HLL sketch for signed-in users."""
    return (
        drop_null_keys(filter_plays(events), "user_id")
        .groupBy(day_of(F.col("ts")).alias("day"))
        .agg(
            n_plays(), F.hll_sketch_agg("user_id", _HLL_LG_CONFIG_K).alias("listeners")
        )
    )


def approx_active_users(sketches: DataFrame) -> DataFrame:
    """Estimate distinct listeners per day, week, month and overall by merging daily sketches."""
    day = F.col("day")
    period_starts = {
        "day": day,
        "week": week_start(day),
        "month": month_start(day),
        "all": F.lit(None),
    }
    periods = F.map_from_arrays(
        F.lit(list(period_starts)), F.array(*period_starts.values())
    )
    return (
        sketches.select(
            F.explode(periods).alias("grain", "period_start"), "n_plays", "listeners"
        )
        .groupBy("grain", "period_start")
        .agg(
            F.sum("n_plays").alias("n_plays"),
            F.hll_sketch_estimate(F.hll_union_agg("listeners")).alias("approx_users"),
        )
    )


def approx_session_quantiles(
    events: DataFrame, percentiles: tuple[int, ...] = (25, 50, 75, 90, 99)
) -> DataFrame:
    """Estimate session duration quantiles by start month, with a rank error of at most 0.01%."""
    sessions = (
        drop_null_keys(events, "session_id", "ts")
        .groupBy("session_id")
        .agg(
            month_start(F.min("ts")).alias("month_start"),
            seconds_between(F.min("ts"), F.max("ts")).alias("seconds"),
        )
    )
    probabilities = [percentile / 100 for percentile in percentiles]
    monthly_stats = sessions.groupBy("month_start").agg(
        F.count("*").alias("n_sessions"),
        F.percentile_approx("seconds", probabilities, _QUANTILE_ACCURACY).alias(
            "quantiles"
        ),
    )
    quantiles = F.inline(F.arrays_zip(F.lit(list(percentiles)), "quantiles"))
    return monthly_stats.select(
        "*", quantiles.alias("percent", "approx_seconds")
    ).select("month_start", "percent", "n_sessions", "approx_seconds")


def approx_hot_songs(events: DataFrame, min_share: float = 1 / 2000) -> DataFrame:
    """Find hot match keys that skew the catalog lookup: those with at least ``min_share`` of plays.

    There are no false negatives, no key below half that share is returned, and the error in each
    count is less than half that share of all plays.
    """
    hot_keys = find_frequent_keys(keyed_plays(events), MATCH_KEY, min_share)
    return hot_keys.toDF(*MATCH_KEY, "approx_plays", "total_plays")


def sample_listeners(
    facts: DataFrame, fraction: float = 0.1, seed: int = 1
) -> DataFrame:
    """Return all fact rows for a random ``fraction`` of users.

    Sampling uses a hash of the seed and user id, so membership is stable as the data grows.
    """
    user_hash = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "user_id"), 11)
    return drop_null_keys(facts, "user_id").filter(
        user_hash < math.floor(fraction * 2**53)
    )
