"""Listener reports: profiles, activity, retention and the paid conversion funnel.

Window functions here run over a user's distinct days or weeks, never over raw events, so window
partition size is bounded by the date range even for very active accounts.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dimlake.analytics.measures import is_free, is_paid
from dimlake.functions.numbers import sum_where
from dimlake.functions.times import day_of, week_start
from dimlake.model.plays import PLAY_PAGE, filter_plays, is_play
from dimlake.operators.funnel import compute_funnel
from dimlake.operators.selection import distinct_rows, drop_null_keys

ACTIVITY_SPANS = (1, 7, 28)


def get_listening_days(events: DataFrame) -> DataFrame:
    """Return the distinct ``(user_id, day)`` pairs with at least one play."""
    plays = drop_null_keys(filter_plays(events), "user_id")
    return distinct_rows(plays, "user_id", day_of(F.col("ts")).alias("day"))


def user_listening_profile(facts: DataFrame) -> DataFrame:
    """Return one row per listener with play volume, variety, top artist and share of paid plays.

    Grouping sets count each user's plays per song, artist, session and day in a single pass. All
    measures, including the top artist, are derived from those aggregates.
    """
    grouping_cols = ["song_id", "artist_id", "session_id", "day"]
    play_counts = (
        drop_null_keys(facts, "user_id")
        .withColumn("day", day_of(F.col("start_time")))
        .groupingSets(
            [["user_id", column] for column in grouping_cols], "user_id", *grouping_cols
        )
        .agg(
            F.count("*").alias("plays"),
            F.count_if(is_paid()).alias("paid"),
            F.min("start_time").alias("first_play"),
            F.max("start_time").alias("last_play"),
        )
    )
    is_day_row = F.col("day").isNotNull()
    artist_id = F.col("artist_id")
    top_artist = F.min(
        F.when(artist_id.isNotNull(), F.struct(-F.col("plays"), artist_id))
    )
    return play_counts.groupBy("user_id").agg(
        sum_where(is_day_row, "plays").alias("n_plays"),
        F.count("song_id").alias("n_songs"),
        F.count("artist_id").alias("n_artists"),
        F.count("session_id").alias("n_sessions"),
        F.count("day").alias("n_days"),
        F.min("first_play").alias("first_play"),
        F.max("last_play").alias("last_play"),
        top_artist["artist_id"].alias("top_artist_id"),
        (sum_where(is_day_row, "paid") / sum_where(is_day_row, "plays")).alias(
            "paid_share"
        ),
    )


def rolling_active_users(events: DataFrame) -> DataFrame:
    """Count exact daily, 7-day and 28-day active listeners for each day with a play.

    Each listening day covers the dates until that user's next one, up to 28 days. On any date a
    user is counted only through their latest listening day, so distinct counts reduce to sums.
    """
    max_span = max(ACTIVITY_SPANS)
    user_window = Window.partitionBy("user_id").orderBy("day")
    activity_intervals = get_listening_days(events).select(
        "day",
        F.least(
            F.datediff(F.lead("day").over(user_window), "day"), F.lit(max_span)
        ).alias("reach"),
        F.lag("day").over(user_window).isNull().alias("is_first"),
    )
    exploded_counts = (
        activity_intervals.groupBy("day", "reach")
        .agg(F.count("*").alias("users"), F.count_if("is_first").alias("new"))
        .withColumn("age", F.explode(F.sequence(F.lit(0), F.col("reach") - 1)))
    )
    age_days = F.col("age")
    active_users = exploded_counts.groupBy(
        F.date_add("day", age_days).alias("activity_date")
    ).agg(
        *(
            sum_where(age_days < span, "users").alias(f"active_{span}d")
            for span in ACTIVITY_SPANS
        ),
        sum_where(age_days == 0, "new").alias("new_users"),
    )
    return active_users.filter(F.col("active_1d") > 0).withColumn(
        "stickiness", F.col("active_1d") / F.col(f"active_{max_span}d")
    )


def retention_cohorts(events: DataFrame) -> DataFrame:
    """Compute the share of each weekly registration cohort that plays a song, by week offset."""
    play_week = F.when(is_play(), week_start(F.col("ts"))).alias("week")
    user_weeks = (
        drop_null_keys(events, "user_id")
        .groupBy("user_id", play_week)
        .agg(F.min("registration").alias("registration"))
    )
    user_window = Window.partitionBy("user_id")
    cohort_activity = user_weeks.select(
        "week",
        week_start(F.min("registration").over(user_window)).alias("cohort_week"),
        (F.row_number().over(user_window.orderBy("week")) == 1).alias("counts_user"),
    )
    week_offset = (
        (F.datediff("week", "cohort_week") / 7).cast("int").alias("week_offset")
    )
    cohort_counts = (
        drop_null_keys(cohort_activity, "cohort_week")
        .groupBy("cohort_week", week_offset)
        .agg(F.count("*").alias("n_active"), F.count_if("counts_user").alias("users"))
        .withColumn(
            "cohort_size", F.sum("users").over(Window.partitionBy("cohort_week"))
        )
    )
    return cohort_counts.filter(F.col("week_offset") >= 0).select(
        "cohort_week",
        "week_offset",
        "cohort_size",
        "n_active",
        (F.col("n_active") / F.col("cohort_size")).alias("retention"),
    )


def upgrade_funnel_steps() -> dict[str, Column]:
    """Return the predicate for each step of the free-to-paid funnel, in order."""
    page = F.col("page")
    return {
        "free_play": (page == PLAY_PAGE) & is_free(),
        "saw_offer": page == "Upgrade",
        "confirmed": page == "ConfirmUpgrade",
        "paid_play": (page == PLAY_PAGE) & is_paid(),
    }


def upgrade_funnel(events: DataFrame) -> DataFrame:
    """Compute the user count and time to convert for each step of the free-to-paid funnel."""
    return compute_funnel(events, "user_id", "ts", upgrade_funnel_steps())


def listening_streaks(events: DataFrame) -> DataFrame:
    """Return each listener's longest streak of consecutive listening days and longest gap."""
    user_window = Window.partitionBy("user_id").orderBy("day")
    listening_days = get_listening_days(events).withColumns(
        {
            "streak": F.unix_date("day") - F.row_number().over(user_window),
            "pause": F.datediff("day", F.lag("day").over(user_window)) - 1,
        }
    )
    streaks = listening_days.groupBy("user_id", "streak").agg(
        F.count("*").cast("int").alias("days"),
        F.min("day").alias("start"),
        F.max("pause").alias("pause"),
    )
    longest_streak_start = F.min_by("start", F.struct(-F.col("days"), "start"))
    return streaks.groupBy("user_id").agg(
        F.count("*").cast("int").alias("n_streaks"),
        F.max("days").alias("longest_days"),
        longest_streak_start.alias("streak_start"),
        F.date_add(longest_streak_start, F.max("days") - 1).alias("streak_end"),
        F.coalesce(F.max("pause"), F.lit(0)).alias("longest_break"),
    )
