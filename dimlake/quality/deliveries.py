"""Log delivery checks for duplicate, late-arriving and missing events."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimlake.functions.numbers import integer_divide, sum_where
from dimlake.functions.text import normalize_case
from dimlake.functions.times import SECONDS_PER_DAY, day_of, epoch_seconds
from dimlake.model.plays import MATCH_KEY, is_play, keyed_catalog
from dimlake.operators.grouping import aggregate_small_groups
from dimlake.operators.ordered import with_next, with_running_total
from dimlake.operators.selection import distinct_rows, drop_null_keys
from dimlake.sources.feeds import LOG_FEED
from dimlake.workspace import materialize

# Distinct integers are sorted in blocks of this size to bound the rows per window partition.
_BLOCK_SIZE = 65_536


def dedupe_events(events: DataFrame) -> DataFrame:
    """Deduplicate staged events on all feed fields, since the log has no event id."""
    return aggregate_small_groups(
        events,
        LOG_FEED.staged_names,
        F.count("*").alias("n_copies"),
        F.min("landed_at").alias("first_landed_at"),
    )


def delay_seconds() -> Column:
    """Return the delay between event time and landing time, in whole seconds."""
    return epoch_seconds(F.col("landed_at")) - epoch_seconds(F.col("ts"))


def landed_later_than(seconds: int) -> Column:
    """Return whether an event's arrival delay exceeds ``seconds``, at sub-second precision."""
    return F.col("landed_at") - F.col("ts") > F.lit(seconds).cast("interval second")


def late_arrival_report(
    events: DataFrame, late_after: int = SECONDS_PER_DAY
) -> DataFrame:
    """Summarize arrival delays per event date, to help size the lookback window of a refresh.

    The quantiles are exact. They are computed from a running total over each day's distinct delays,
    so no task has to hold a full day of events.
    """
    delays = (
        drop_null_keys(events, "ts")
        .groupBy(
            day_of(F.col("ts")).alias("event_date"), delay_seconds().alias("delay")
        )
        .count()
    )
    delay = F.col("delay")
    cumulative_counts = with_running_total(
        materialize(delays),
        ["event_date"],
        ["delay"],
        integer_divide(delay, _BLOCK_SIZE),
        "count",
    )

    def quantile(percent: int) -> Column:
        return F.min(
            F.when(
                F.col("running_total") * 100 >= F.col("group_total") * percent, delay
            )
        )

    return cumulative_counts.groupBy("event_date").agg(
        F.sum("count").alias("n_events"),
        sum_where(delay > late_after, "count").alias("n_late"),
        quantile(50).alias("median_delay"),
        quantile(99).alias("p99_delay"),
        F.max(delay).alias("max_delay"),
    )


def session_sequence_gaps(events: DataFrame) -> DataFrame:
    """Find gaps in each session's ``item_in_session`` sequence, which should start at 0."""
    item = F.col("item_in_session")
    items = distinct_rows(
        drop_null_keys(events, "session_id").filter(item >= 0), "session_id", item
    )
    with_previous = with_next(
        items,
        ["session_id"],
        [item.desc()],
        -integer_divide(item, _BLOCK_SIZE),
        ["item_in_session"],
        "below",
    )
    expected = F.coalesce(F.col("below.item_in_session") + 1, F.lit(0))
    return with_previous.filter(item > expected).select(
        "session_id",
        expected.alias("gap_start"),
        (item - 1).alias("gap_end"),
        (item - expected).cast("bigint").alias("n_missing"),
    )


def play_reconciliation(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Reconcile delivered events with expected fact rows, counting outcomes per landing date."""
    outcome = (
        F.when(F.col("ts").isNull(), "no_time")
        .when(is_play(), "play")
        .otherwise("other")
    )
    event_counts = events.groupBy(
        day_of(F.col("landed_at")).alias("landing_date"),
        outcome.alias("outcome"),
        normalize_case(F.col("artist")).alias("artist_key"),
        normalize_case(F.col("song")).alias("title_key"),
    ).count()
    catalog_counts = (
        keyed_catalog(catalog).groupBy(*MATCH_KEY).agg(F.count("*").alias("n_records"))
    )

    is_play_event = F.col("outcome") == "play"
    n_matches = F.coalesce("n_records", F.lit(0))
    return (
        event_counts.join(catalog_counts, list(MATCH_KEY), "left")
        .groupBy("landing_date")
        .agg(
            F.sum("count").alias("n_events"),
            sum_where(F.col("outcome") == "no_time", "count").alias("n_no_time"),
            sum_where(F.col("outcome") == "other", "count").alias("n_other_page"),
            sum_where(is_play_event & (n_matches == 0), "count").alias("n_unmatched"),
            sum_where(is_play_event & (n_matches == 1), "count").alias("n_single"),
            sum_where(is_play_event & (n_matches > 1), "count").alias("n_multiple"),
            sum_where(
                is_play_event, F.col("count") * F.greatest(n_matches, F.lit(1))
            ).alias("n_fact_rows"),
        )
    )
