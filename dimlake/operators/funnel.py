"""Ordered conversion funnel analysis."""

from collections.abc import Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimlake.functions.times import epoch_seconds
from dimlake.operators.joins import lookup_join
from dimlake.operators.selection import drop_null_keys, union_all
from dimlake.workspace import materialize


def compute_funnel(
    events: DataFrame, user_col: str, time: str, steps: Mapping[str, Column]
) -> DataFrame:
    """Return each step's user count, conversion rate from the prior step and mean time to convert.

    A user reaches a step at their earliest event that meets its condition at or after the time they
    reached the previous step. Each step joins its events to one row per remaining user and takes
    the minimum, so a user's events never have to be collected in a single task.
    """
    flags = {
        f"_step{step_num}": condition
        for step_num, condition in enumerate(steps.values(), 1)
    }
    funnel_events = drop_null_keys(events, user_col, time).filter(
        reduce(or_, steps.values())
    )
    flagged_events = materialize(
        funnel_events.withColumns(flags).select(
            user_col, epoch_seconds(F.col(time)).alias("at"), *flags
        )
    )
    step_metrics, previous = [], None
    for step_num, (name, flag) in enumerate(zip(steps, flags), 1):
        step_events = flagged_events.filter(F.col(flag)).select(user_col, "at")
        converted = materialize(
            _find_earliest_conversions(step_events, previous, user_col)
        )
        previous_count = (
            F.lit(None) if previous is None else previous.agg(F.count("*")).scalar()
        )
        totals = converted.agg(
            F.count("*").alias("n_users"), F.avg("wait").alias("mean_seconds")
        )
        step_metrics.append(
            totals.select(
                F.lit(step_num).alias("step"),
                F.lit(name).alias("step_name"),
                "n_users",
                F.try_divide("n_users", previous_count).alias("conversion"),
                "mean_seconds",
            )
        )
        previous = converted
    return union_all(step_metrics)


def _find_earliest_conversions(
    events: DataFrame, previous: DataFrame | None, user_col: str
) -> DataFrame:
    if previous is None:
        events = events.withColumn("since", F.lit(None).cast("bigint"))
    else:
        previous_times = previous.select(user_col, F.col("at").alias("since"))
        events = lookup_join(events, previous_times, [user_col], "inner").filter(
            F.col("at") >= F.col("since")
        )
    return events.groupBy(user_col).agg(
        F.min("at").alias("at"), F.min(F.col("at") - F.col("since")).alias("wait")
    )
