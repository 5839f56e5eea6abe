"""Usage reports: plays by time, user segment and device, and peak concurrency."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dimlake.analytics.measures import is_free, is_paid, n_listeners, n_plays
from dimlake.functions.times import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    calendar_parts,
    day_of,
    epoch_seconds,
    from_epoch_seconds,
    month_start,
)
from dimlake.model.plays import filter_plays
from dimlake.operators.joins import lookup_join
from dimlake.workspace import materialize

# Device types found in user agents, in order of precedence.
DEVICES = ("phone", "tablet", "desktop", "speaker", "car")


def plays_by_day_and_level(facts: DataFrame) -> DataFrame:
    """Count plays, matched plays and listeners per day and subscription level."""
    return facts.groupBy(day_of(F.col("start_time")).alias("play_date"), "level").agg(
        n_plays(), F.count("song_id").alias("n_matched"), n_listeners()
    )


def plays_by_weekday_hour(facts: DataFrame) -> DataFrame:
    """Count plays by weekday and hour, with separate columns for free and paid plays.

    Weekday and hour reuse the time dimension's expressions, which avoids a join to that table.
    """
    time_parts = calendar_parts(F.col("start_time"))
    n_free = F.count_if(is_free())
    n_paid = F.count_if(is_paid())
    hourly_counts = facts.groupBy(
        time_parts["weekday"].alias("weekday"), time_parts["hour"].alias("hour")
    ).agg(
        n_plays(),
        n_free.alias("n_free"),
        n_paid.alias("n_paid"),
        (F.count("*") - n_free - n_paid).alias("n_other"),
        n_listeners(),
    )
    # An unpartitioned window is safe here: there are at most 168 rows, one per hour of the week.
    return hourly_counts.withColumn(
        "share", F.col("n_plays") / F.sum("n_plays").over(Window.partitionBy())
    )


def plays_cube(facts: DataFrame, users: DataFrame) -> DataFrame:
    """Count plays, listeners and songs by month, level and gender, with all subtotals.

    ``rolled_up`` is the grouping id, a bitmask that distinguishes subtotals from null values: 4 if
    month is rolled up, 2 for level and 1 for gender.
    """
    cube_cols = ["month_start", "level", "gender"]
    user_genders = users.groupBy("user_id").agg(F.min("gender").alias("gender"))
    month = month_start(F.col("start_time")).alias("month_start")
    play_counts = materialize(
        facts.groupBy("user_id", "song_id", month, "level").agg(n_plays())
    )
    counts_with_gender = lookup_join(
        play_counts, materialize(user_genders), ["user_id"]
    )
    # Pre-aggregate to each cell's users and songs so the cube does not expand every fact 24 times.
    pre_aggregated = counts_with_gender.groupingSets(
        [[*cube_cols, "user_id"], [*cube_cols, "song_id"]],
        *cube_cols,
        "user_id",
        "song_id",
    ).agg(F.when(F.grouping("song_id") == 1, F.sum("n_plays")).alias("plays"))
    cube_counts = pre_aggregated.cube(*cube_cols).agg(
        F.grouping_id().cast("int").alias("rolled_up"),
        F.sum("plays").alias("n_plays"),
        n_listeners(),
        F.count_distinct("song_id").alias("n_songs"),
    )
    return cube_counts.select(
        "rolled_up", *cube_cols, "n_plays", "n_listeners", "n_songs"
    )


def plays_by_device(facts: DataFrame) -> DataFrame:
    """Count monthly plays by app and device type, parsed from "App/version (System; device) ..."."""
    facts_with_agent = facts.withColumn(
        "agent", F.replace(F.lower("user_agent"), F.lit('"'))
    )
    user_agent = F.col("agent")
    return facts_with_agent.groupBy(
        "year",
        "month",
        _parse_app(user_agent).alias("app"),
        _parse_device_type(user_agent).alias("device"),
    ).agg(n_plays(), n_listeners(), F.count_distinct("session_id").alias("n_sessions"))


def peak_concurrent_plays(
    events: DataFrame, longest: int = SECONDS_PER_DAY
) -> DataFrame:
    """Compute peak concurrent plays, the time of the peak and seconds streamed per clock hour.

    A play is active for its full length, which must be above 0 and at most ``longest`` seconds.
    Plays are split at hour boundaries, and each interval emits +1 at its start and -1 at its end.
    Each hour therefore starts at zero and gets its own sweep-line pass over at most 3,601 rows.
    """
    length = F.col("length")
    start = epoch_seconds(F.col("ts"))
    play_intervals = (
        filter_plays(events)
        .filter((length > 0) & (length <= longest))
        .select(start.alias("start"), (start + F.ceil(length)).alias("end"))
    )
    hours = F.sequence(
        F.floor(F.col("start") / SECONDS_PER_HOUR),
        F.floor((F.col("end") - 1) / SECONDS_PER_HOUR),
    )
    hour = F.col("hour")
    boundary_events = F.stack(
        F.lit(2),
        *(F.greatest("start", hour * SECONDS_PER_HOUR), F.lit(1)),
        *(F.least("end", (hour + 1) * SECONDS_PER_HOUR), F.lit(-1)),
    )
    deltas = (
        play_intervals.withColumn("hour", F.explode(hours))
        .select("hour", boundary_events.alias("second", "change"))
        .groupBy("hour", "second")
        .agg(F.sum("change").alias("change"))
    )
    concurrent_plays = F.sum("change").over(
        Window.partitionBy("hour").orderBy("second")
    )
    peak_at = F.min_by("second", F.struct(-F.col("playing"), "second"))
    hourly_peaks = (
        deltas.withColumn("playing", concurrent_plays)
        .groupBy("hour")
        .agg(
            F.max("playing").alias("peak_plays"),
            from_epoch_seconds(peak_at).alias("peak_at"),
            F.sum(
                F.col("change") * ((hour + 1) * SECONDS_PER_HOUR - F.col("second"))
            ).alias("play_seconds"),
        )
    )
    return hourly_peaks.select(
        from_epoch_seconds(hour * SECONDS_PER_HOUR).alias("hour_start"),
        "peak_plays",
        "peak_at",
        "play_seconds",
    )


def _parse_app(user_agent: Column) -> Column:
    return F.when(
        F.instr(user_agent, "/") > 1, F.substring_index(user_agent, "/", 1)
    ).otherwise("unknown")


def _parse_device_type(user_agent: Column) -> Column:
    device_matches = (
        F.when(user_agent.contains(f"; {device})"), device) for device in DEVICES
    )
    return F.coalesce(*device_matches, F.lit("unknown"))
