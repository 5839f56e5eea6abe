"""Seasonal forecast of hourly plays per region."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimlake.analytics.measures import n_plays
from dimlake.functions.numbers import sum_where
from dimlake.functions.times import (
    SECONDS_PER_HOUR,
    from_epoch_seconds,
    time_bucket_index,
    time_literal,
)
from dimlake.model.plays import filter_plays
from dimlake.workspace import materialize

_HOURS_PER_WEEK = 168


def extract_region(location: Column) -> Column:
    """Return the part of "Town, Region" after the last comma, or "unknown" if there is none."""
    last_part = F.substring_index(location, ", ", -1)
    return F.when(location.contains(", "), last_part).otherwise("unknown")


def forecast_hourly_plays(
    events: DataFrame,
    cutoff: date,
    horizon_hours: int = 4 * _HOURS_PER_WEEK,
    weekly_decay: float = 0.9,
    prior_plays: float = 10_000,
) -> DataFrame:
    """Return forecast and actual plays for each region and hour, starting at ``cutoff``.

    The model is multiplicative and seasonal: a region's share of all plays, times the mean plays
    for that weekday, times that hour's share of daily plays. All three factors are estimated from
    the plays before the cutoff.

    Args:
        weekly_decay: The weight of each week of history relative to the following week.
        prior_plays: The play count at which a region's hourly profile gets the same weight as the
            global profile. Shrinks small regions toward the global profile to avoid fitting noise.
    """
    cutoff_hour = time_bucket_index(time_literal(cutoff), SECONDS_PER_HOUR)
    hourly_counts = materialize(
        filter_plays(events)
        .groupBy(
            extract_region(F.col("location")).alias("region"),
            (time_bucket_index(F.col("ts"), SECONDS_PER_HOUR) - cutoff_hour).alias(
                "offset"
            ),
        )
        .agg(n_plays())
    )
    history = _with_seasonal_features(
        hourly_counts.filter(F.col("offset") < 0)
    ).withColumn("weight", F.pow(weekly_decay, -F.col("day") / 7))
    horizon = F.explode(F.sequence(F.lit(0), F.lit(horizon_hours - 1)))
    grid = _with_seasonal_features(
        _regional_hourly_shares(history, prior_plays).withColumn("offset", horizon)
    )
    forecast = F.col("daily_plays") * F.col("rhythm")[F.col("hour")]
    return (
        grid.join(F.broadcast(_weekday_levels(history)), "weekday", "left")
        .withColumn("forecast_plays", F.coalesce(forecast, F.lit(0.0)))
        .join(hourly_counts, ["region", "offset"], "left")
        .select(
            "region",
            from_epoch_seconds(
                (cutoff_hour + F.col("offset")) * SECONDS_PER_HOUR
            ).alias("hour_start"),
            F.coalesce("n_plays", F.lit(0)).alias("actual_plays"),
            "forecast_plays",
        )
    )


def _with_seasonal_features(df: DataFrame) -> DataFrame:
    """Derive ``day``, ``weekday`` and ``hour``, all relative to the cutoff, from the hour offset."""
    day = F.floor(F.col("offset") / 24)
    return df.withColumns(
        {
            "day": day,
            "weekday": F.pmod(day, 7),
            "hour": F.pmod("offset", 24).cast("int"),
        }
    )


def _weekday_levels(history: DataFrame) -> DataFrame:
    """Compute the weighted mean daily plays for each weekday (at most seven rows).

    Days with no plays are treated as gaps in the log and excluded.
    """
    daily_counts = history.groupBy("day", "weekday", "weight").agg(
        F.sum("n_plays").alias("n_plays")
    )
    weighted_mean = F.try_divide(
        F.sum(F.col("n_plays") * F.col("weight")), F.sum("weight")
    )
    return daily_counts.groupBy("weekday").agg(weighted_mean.alias("daily_plays"))


def _regional_hourly_shares(history: DataFrame, prior_plays: float) -> DataFrame:
    """Compute each region's smoothed share of total daily plays as an array indexed by hour."""
    weighted_plays = F.col("n_plays") * F.col("weight")
    by_hour = F.array(
        *(sum_where(F.col("hour") == hour, weighted_plays) for hour in range(24))
    )
    totals = F.struct(by_hour.alias("hours"), F.sum(weighted_plays).alias("all"))
    regions = history.groupBy("region").agg(totals.alias("own"))
    regions = regions.withColumn("overall", history.agg(totals).scalar())

    def compute_share(region_plays: Column, global_plays: Column) -> Column:
        global_share = F.try_divide(global_plays, F.col("overall.all"))
        smoothed_share = (region_plays + prior_plays * global_share) / (
            F.col("own.all") + prior_plays
        )
        return smoothed_share * F.try_divide(F.col("own.all"), F.col("overall.all"))

    return regions.select(
        "region",
        F.zip_with("own.hours", "overall.hours", compute_share).alias("rhythm"),
    )
