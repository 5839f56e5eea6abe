"""Popularity reports: song charts, artist charts and catalog coverage."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dimlake.analytics.measures import is_paid, n_listeners, n_plays
from dimlake.functions.text import normalize_case
from dimlake.functions.times import day_of, week_start
from dimlake.operators.joins import lookup_join
from dimlake.operators.ordered import with_range_blocks, with_running_total
from dimlake.operators.selection import drop_null_keys, top_per_key
from dimlake.workspace import materialize


def rank_top_songs(play_counts: DataFrame, period_col: str, size: int) -> DataFrame:
    """Return the top ``size`` songs by ``n_plays`` per period, breaking ties by smallest id."""
    return top_per_key(play_counts, [period_col], [F.desc("n_plays"), "song_id"], size)


def count_daily_song_plays(facts: DataFrame) -> DataFrame:
    """Count plays per day and catalog song."""
    play_date = day_of(F.col("start_time")).alias("play_date")
    return drop_null_keys(facts, "song_id").groupBy(play_date, "song_id").agg(n_plays())


def weekly_song_chart(facts: DataFrame, songs: DataFrame, size: int = 100) -> DataFrame:
    """Return each week's most played songs with their chart position in the previous week."""
    week = week_start(F.col("start_time")).alias("week_start")
    play_counts = (
        drop_null_keys(facts, "song_id")
        .groupBy(week, "song_id")
        .agg(n_plays(), n_listeners())
    )
    song_window = Window.partitionBy("song_id").orderBy(F.unix_date("week_start"))
    chart = rank_top_songs(play_counts, "week_start", size).withColumn(
        "previous_position", F.min("position").over(song_window.rangeBetween(-7, -7))
    )
    titles = songs.groupBy("song_id").agg(F.min("title").alias("title"))
    return chart.join(titles, "song_id", "left").select(
        "week_start",
        "position",
        "song_id",
        "title",
        "n_plays",
        "n_listeners",
        "previous_position",
    )


def trending_songs(facts: DataFrame, size: int = 20, days: int = 7) -> DataFrame:
    """Return each day's top songs by gain in plays over their mean for the previous ``days``."""
    trailing_window = (
        Window.partitionBy("song_id")
        .orderBy(F.unix_date("play_date"))
        .rangeBetween(-days, -1)
    )
    play_counts = count_daily_song_plays(facts).withColumn(
        "prior_plays", F.coalesce(F.sum("n_plays").over(trailing_window), F.lit(0))
    )
    # Rank by gain * `days`, which is an integer, so that ties compare exactly.
    scaled_gain = F.col("n_plays") * days - F.col("prior_plays")
    rising_songs = play_counts.filter(scaled_gain > 0)
    gain = F.col("n_plays") - F.col("prior_plays") / days
    return top_per_key(
        rising_songs, ["play_date"], [scaled_gain.desc(), "song_id"], size
    ).select(
        "play_date", "position", "song_id", "n_plays", "prior_plays", gain.alias("gain")
    )


def monthly_artist_shares(facts: DataFrame, artists: DataFrame) -> DataFrame:
    """Compute each artist's share of monthly plays, and a cumulative share to show concentration."""
    month_cols = ["year", "month"]
    order_by = [F.desc("n_plays"), "artist_id"]
    play_counts = (
        drop_null_keys(facts, "artist_id")
        .groupBy(*month_cols, "artist_id")
        .agg(n_plays(), F.count_if(is_paid()).alias("n_paid_plays"), n_listeners())
    )
    counts_with_blocks = with_range_blocks(
        play_counts, [*month_cols, *order_by], "block"
    )
    running_totals = with_running_total(
        counts_with_blocks, month_cols, order_by, F.col("block"), "n_plays"
    )
    return running_totals.join(
        artists.select("artist_id", "artist_name"), "artist_id", "left"
    ).select(
        *month_cols,
        "artist_id",
        "artist_name",
        "n_plays",
        "n_paid_plays",
        "n_listeners",
        (F.col("n_plays") / F.col("group_total")).alias("share"),
        (F.col("running_total") / F.col("group_total")).alias("running_share"),
    )


def top_artists_by_location(
    facts: DataFrame, artists: DataFrame, size: int = 5
) -> DataFrame:
    """Return the most played artists per listener location, flagging those based there.

    ``lift`` is the artist's share in that location divided by their share across all locations.
    """
    play_counts = materialize(
        drop_null_keys(facts, "location", "artist_id")
        .groupBy("location", "artist_id")
        .agg(n_plays())
    )
    total_plays = F.sum("n_plays")
    location_totals = play_counts.groupBy("location").agg(
        total_plays.alias("location_plays")
    )
    artist_locations = artists.select(
        "artist_id", "artist_name", F.col("location").alias("home")
    )
    artist_totals = play_counts.groupBy("artist_id").agg(
        total_plays.alias("artist_plays")
    )
    artist_lookup = materialize(
        artist_totals.join(artist_locations, "artist_id", "left")
    )

    top_artists = top_per_key(
        play_counts, ["location"], [F.desc("n_plays"), "artist_id"], size
    )
    local_share = F.col("n_plays") / F.col("location_plays")
    overall_share = F.col("artist_plays") / play_counts.agg(total_plays).scalar()
    is_local = normalize_case(F.col("home")).eqNullSafe(
        normalize_case(F.col("location"))
    )
    return lookup_join(
        top_artists.join(location_totals, "location"), artist_lookup, ["artist_id"]
    ).select(
        "location",
        "position",
        "artist_id",
        "artist_name",
        "n_plays",
        (local_share / overall_share).alias("lift"),
        is_local.alias("is_local"),
    )


def catalog_reach_by_decade(facts: DataFrame, songs: DataFrame) -> DataFrame:
    """Count songs, unplayed songs, plays and listeners per release decade."""
    release_year = F.max("year").cast("int")
    song_decades = songs.groupBy("song_id").agg(
        (release_year - F.pmod(release_year, 10)).alias("decade")
    )
    play_counts = (
        drop_null_keys(facts, "song_id").groupBy("song_id", "user_id").agg(n_plays())
    )
    counts_with_decade = lookup_join(
        materialize(play_counts), song_decades, ["song_id"], "inner"
    )
    play_stats = counts_with_decade.groupBy(F.col("decade").alias("played_decade")).agg(
        F.count_distinct("song_id").alias("n_played"),
        F.sum("n_plays").alias("n_plays"),
        n_listeners(),
    )
    song_counts = song_decades.groupBy("decade").agg(F.count("*").alias("n_songs"))
    coverage = song_counts.join(
        play_stats, F.col("decade").eqNullSafe(F.col("played_decade")), "left"
    )
    return coverage.fillna(0, ["n_played", "n_plays", "n_listeners"]).select(
        "decade",
        "n_songs",
        (F.col("n_songs") - F.col("n_played")).alias("n_unplayed"),
        "n_plays",
        "n_listeners",
    )
