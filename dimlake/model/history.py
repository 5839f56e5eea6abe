"""The user dimension with SCD type 2 history."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimlake.functions.times import SECONDS_PER_HOUR, time_bucket_index
from dimlake.operators.ordered import collapse_runs, distinct_in_blocks
from dimlake.operators.selection import ascending, drop_null_keys


def user_level_history(events: DataFrame) -> DataFrame:
    """Build a type 2 slowly changing dimension of each user's subscription level.

    A version is a run of consecutive events with the same level. It is valid until the next version
    starts, so a user's versions have no gaps and only the last is current.
    """
    order_cols = ["ts", "item_in_session", "level"]
    keys, order = ["user_id"], ascending(*order_cols)
    levels = drop_null_keys(events, *keys, "ts", "level").select(*keys, *order_cols)
    bucketed = distinct_in_blocks(
        levels, keys, order, time_bucket_index(F.col("ts"), SECONDS_PER_HOUR)
    )
    measures = {"ts": F.min, "count": F.sum}
    versions = collapse_runs(bucketed, keys, order, F.col("block"), "level", measures)

    # Emit each version twice so that the copy sets valid_to on the previous version. A window would
    # give the same result, but would put all versions of a frequently switching user in one task.
    bounds = versions.withColumn(
        "closing", F.explode(F.array(F.lit(False), F.lit(True)))
    )
    bounds = bounds.withColumn(
        "version", (F.col("run") - F.col("closing").cast("int")).cast("int")
    )
    is_opening = ~F.col("closing")
    is_closing = F.col("closing")
    return (
        bounds.filter(F.col("version") > 0)
        .groupBy("user_id", "version")
        .agg(
            F.min(F.when(is_opening, F.col("level"))).alias("level"),
            F.min(F.when(is_opening, F.col("ts"))).alias("valid_from"),
            F.min(F.when(is_closing, F.col("ts"))).alias("valid_to"),
            F.bool_and(is_opening).alias("is_current"),
            F.min(F.when(is_opening, F.col("count"))).alias("n_events"),
        )
    )
