"""Artist community detection and recommendations based on consecutive plays.

Only adjacent plays in a session are linked, so the graph is no larger than the log regardless of
the length of a session or a user's history.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimlake.analytics.measures import n_plays
from dimlake.functions.times import SECONDS_PER_HOUR, time_bucket_index, time_literal
from dimlake.operators.communities import find_communities
from dimlake.operators.joins import lookup_join
from dimlake.operators.keys import with_sequential_key
from dimlake.operators.ordered import distinct_in_blocks, with_next
from dimlake.operators.selection import drop_null_keys, top_per_key
from dimlake.workspace import materialize, run_concurrently

_GLOBAL_CHART = "everyone"
_MIN_AFFINITY = 1e-6
_RANKS_PER_CHUNK = 1000


def build_artist_edges(facts: DataFrame) -> DataFrame:
    """Build undirected edges between consecutively played artists, weighted by session count."""
    session_keys = ["session_id"]
    order_by = ["start_time", "artist_id"]
    plays = drop_null_keys(facts, *session_keys, "artist_id").select(
        *session_keys, *order_by
    )
    distinct_plays = distinct_in_blocks(
        plays,
        session_keys,
        order_by,
        time_bucket_index(F.col("start_time"), SECONDS_PER_HOUR),
    )
    artist = F.col("artist_id")
    next_artist = F.col("next.artist_id")
    return (
        with_next(distinct_plays, session_keys, order_by, F.col("block"), ["artist_id"])
        .filter(artist != next_artist)
        .groupBy(
            F.least(artist, next_artist).alias("source"),
            F.greatest(artist, next_artist).alias("target"),
        )
        .agg(F.count_distinct("session_id").alias("weight"))
    )


def artist_communities(
    facts: DataFrame, artists: DataFrame, resolution: float = 1.25
) -> DataFrame:
    """Assign each played artist to a community of artists that are often played together.

    ``community_id`` and ``community_name`` come from the community's most played artist. An artist
    with no edges forms a singleton community.
    """
    play_counts = drop_null_keys(facts, "artist_id").groupBy("artist_id").agg(n_plays())
    assignments = find_communities(build_artist_edges(facts), resolution).toDF(
        "artist_id", "scene"
    )
    members = materialize(
        play_counts.join(assignments, "artist_id", "left")
        .join(artists.select("artist_id", "artist_name"), "artist_id", "left")
        .withColumn("scene", F.coalesce("scene", "artist_id"))
    )
    top_artist = F.min(F.struct(-F.col("n_plays"), "artist_id", "artist_name"))
    communities = members.groupBy("scene").agg(
        top_artist["artist_id"].alias("community_id"),
        top_artist["artist_name"].alias("community_name"),
        F.count("*").alias("community_size"),
    )
    return lookup_join(members, communities, ["scene"]).select(
        "artist_id",
        "artist_name",
        "community_id",
        "community_name",
        "community_size",
        "n_plays",
    )


def recommend_artists(
    facts: DataFrame, cutoff: date, top_n: int = 10, resolution: float = 1.25
) -> DataFrame:
    """Recommend the ``top_n`` previously unplayed artists for each user active before ``cutoff``.

    Communities detected on the full artist graph act as the model's factors. An artist's score is
    the user's affinity for its community times its share of that community's listeners. Global
    popularity acts as an extra community for which every user has a small affinity. The best
    unplayed artists are therefore at the top of each community's chart, which gives exact results
    without scoring the whole catalog.
    """
    train_df = drop_null_keys(facts, "user_id", "artist_id").filter(
        F.col("start_time") < time_literal(cutoff)
    )
    interactions, communities = run_concurrently(
        facts.sparkSession,
        lambda: materialize(train_df.groupBy("user_id", "artist_id").agg(n_plays())),
        lambda: find_communities(build_artist_edges(train_df), resolution).toDF(
            "artist_id", "scene"
        ),
    )
    charts = F.array_compact(
        F.array(F.concat(F.lit("scene "), "scene"), F.lit(_GLOBAL_CHART))
    )
    interactions = lookup_join(interactions, communities, ["artist_id"]).withColumn(
        "chart", F.explode(charts)
    )
    interactions = materialize(interactions)

    affinities = interactions.groupBy("user_id", "chart").agg(
        F.count("*").alias("n_heard")
    )
    affinity = F.when(F.col("chart") == _GLOBAL_CHART, _MIN_AFFINITY).otherwise(
        F.col("n_heard")
    )
    candidates = lookup_join(
        _generate_candidate_ranks(affinities, top_n),
        _build_artist_charts(interactions),
        ["chart", "rank"],
        "inner",
    )
    scores = (
        candidates.select(
            "user_id", "artist_id", (affinity * F.col("share")).alias("score")
        )
        .unionByName(
            interactions.select("user_id", "artist_id", "n_plays"),
            allowMissingColumns=True,
        )
        .groupBy("user_id", "artist_id")
        .agg(F.max("score").alias("score"), F.count("n_plays").alias("played"))
        .filter(F.col("played") == 0)
    )
    recommendations = top_per_key(
        scores, ["user_id"], [F.desc("score"), "artist_id"], top_n
    )
    return recommendations.select("user_id", "position", "artist_id", "score")


def _build_artist_charts(interactions: DataFrame) -> DataFrame:
    """Compute each artist's zero-based ``rank`` and listener ``share`` within each ``chart``."""
    listener_counts = interactions.groupBy("chart", "artist_id").count()
    order_by = [F.asc("chart"), F.desc("count"), F.asc("artist_id")]
    numbered = with_sequential_key(listener_counts, "place", order_by)
    totals = numbered.groupBy("chart").agg(
        F.min("place").alias("top"), F.sum("count").alias("all")
    )
    rank = F.col("place") - F.col("top")
    share = F.col("count") / F.col("all")
    ranked = lookup_join(numbered, materialize(totals), ["chart"])
    ranked = ranked.withColumns({"rank": rank, "share": share})
    return materialize(ranked.select("chart", "rank", "artist_id", "share"))


def _generate_candidate_ranks(affinities: DataFrame, top_n: int) -> DataFrame:
    """Generate enough ranks per user and chart to cover the ``top_n`` unplayed artists.

    Ranks are exploded in repartitioned chunks to avoid skew from users with very large histories.
    """
    chunk_start = F.col("first")
    max_rank = F.col("n_heard") + top_n - 1
    chunks = affinities.withColumn(
        "first", F.explode(F.sequence(F.lit(0), max_rank, F.lit(_RANKS_PER_CHUNK)))
    )
    ranks = F.explode(
        F.sequence(chunk_start, F.least(chunk_start + _RANKS_PER_CHUNK - 1, max_rank))
    )
    return materialize(chunks.repartition("user_id", "first")).withColumn("rank", ranks)
