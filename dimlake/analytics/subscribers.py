"""Free and paid user counts, and transitions between subscription states."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dimlake.analytics.measures import is_free, is_paid
from dimlake.functions.times import day_of
from dimlake.operators.selection import drop_null_keys, sort_key

# When events tie on timestamp and session position, the higher state value is treated as later.
_NONE, _FREE, _PAID, _CLOSED = range(4)


def subscriber_movements(events: DataFrame) -> DataFrame:
    """Count end-of-day free and paid users for each day with an event that indicates a state.

    A user's last known state carries forward indefinitely. Four transition counts compare
    consecutive end-of-day states and reconcile the change in ``n_paid``: ``n_joined_paid`` (new or
    reactivated accounts) plus ``n_upgraded``, minus ``n_downgraded`` and ``n_closed_paid``.

    Events are aggregated to one row per user and day before any window function runs. Totals are
    running sums of daily deltas, so inactive users add no work.
    """
    state_expr = F.when(F.col("page") == "CloseAccount", _CLOSED).when(is_paid(), _PAID)
    events_with_state = events.withColumn("state", state_expr.when(is_free(), _FREE))
    curr_state = F.col("state")
    prev_state = F.col("before")
    end_of_day_states = (
        drop_null_keys(events_with_state, "user_id", "ts", "state")
        .groupBy("user_id", day_of(F.col("ts")).alias("activity_date"))
        .agg(
            F.max_by(
                curr_state, sort_key(F.col("ts"), F.col("item_in_session"), curr_state)
            ).alias("state")
        )
    )
    lagged_state = F.lag(curr_state, default=_NONE).over(
        Window.partitionBy("user_id").orderBy("activity_date")
    )

    def count_users_in_state(state: int) -> Column:
        net_change = F.count_if(curr_state == state) - F.count_if(prev_state == state)
        return F.sum(net_change).over(Window.orderBy("activity_date"))

    return (
        end_of_day_states.withColumn("before", lagged_state)
        .groupBy("activity_date")
        .agg(
            count_users_in_state(_FREE).alias("n_free"),
            count_users_in_state(_PAID).alias("n_paid"),
            F.count_if(prev_state.isin(_NONE, _CLOSED) & (curr_state == _PAID)).alias(
                "n_joined_paid"
            ),
            F.count_if((prev_state == _FREE) & (curr_state == _PAID)).alias(
                "n_upgraded"
            ),
            F.count_if((prev_state == _PAID) & (curr_state == _FREE)).alias(
                "n_downgraded"
            ),
            F.count_if((prev_state == _PAID) & (curr_state == _CLOSED)).alias(
                "n_closed_paid"
            ),
        )
    )
