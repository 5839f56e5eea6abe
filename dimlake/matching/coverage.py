"""Catalog coverage reports: duplicate match keys, missing songs and fuzzy title matches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimlake.analytics.measures import n_listeners, n_plays
from dimlake.functions.text import normalize_case
from dimlake.model.plays import MATCH_KEY, keyed_catalog, keyed_plays
from dimlake.operators.joins import lookup_join, anti_join_keys
from dimlake.operators.selection import distinct_rows, drop_null_keys, top_per_key
from dimlake.operators.similarity import MAX_EDITS, edit_distance_join
from dimlake.workspace import materialize, get_shuffle_partitions


def catalog_match_conflicts(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Report duplicate catalog match keys and the extra fact rows caused by their join fan-out."""
    duplicate_keys = (
        keyed_catalog(catalog)
        .groupBy(*MATCH_KEY)
        .agg(
            F.count("*").alias("n_records"),
            F.count_distinct("song_id").alias("n_song_ids"),
        )
        .filter(F.col("n_records") > 1)
    )
    play_counts = keyed_plays(events).groupBy(*MATCH_KEY).agg(n_plays())
    return (
        duplicate_keys.join(play_counts, list(MATCH_KEY), "left")
        .fillna(0, ["n_plays"])
        .withColumn("extra_fact_rows", F.col("n_plays") * (F.col("n_records") - 1))
    )


def missing_catalog_songs(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Report played songs missing from the catalog, flagging whether the catalog has the artist."""
    play_stats = (
        keyed_plays(events)
        .groupBy(*MATCH_KEY)
        .agg(
            n_plays(),
            n_listeners(),
            F.min("ts").alias("first_played"),
            F.max("ts").alias("last_played"),
        )
    )
    artists = distinct_rows(
        catalog,
        normalize_case(F.col("artist_name")).alias("artist_key"),
        F.lit(True).alias("artist_known"),
    )
    missing = lookup_join(
        _anti_join_catalog(catalog, play_stats), artists, ["artist_key"]
    )
    return missing.fillna(False, ["artist_known"])


def fuzzy_match_songs(
    events: DataFrame, catalog: DataFrame, max_distance: int = MAX_EDITS
) -> DataFrame:
    """Map unmatched titles to the artist's closest catalog title within ``max_distance`` edits."""
    unmatched = _anti_join_catalog(
        catalog, keyed_plays(events).groupBy(*MATCH_KEY).agg(n_plays())
    )
    titles = (
        drop_null_keys(keyed_catalog(catalog), "song_id")
        .groupBy("artist_key", F.col("title_key").alias("catalog_title_key"))
        .agg(F.min("song_id").alias("song_id"))
    )
    # Repartition across all tasks first, because each key explodes into about a hundred probes.
    probes = materialize(
        unmatched.repartition(get_shuffle_partitions(events.sparkSession), "title_key")
    )
    candidates = edit_distance_join(
        probes, titles, ["artist_key"], "title_key", "catalog_title_key", max_distance
    )
    best = top_per_key(
        candidates, MATCH_KEY, ["distance", "song_id", "catalog_title_key"], 1
    )
    return best.select(
        *MATCH_KEY, "song_id", "catalog_title_key", "distance", "n_plays"
    )


def _anti_join_catalog(catalog: DataFrame, key_stats: DataFrame) -> DataFrame:
    return anti_join_keys(key_stats, distinct_rows(keyed_catalog(catalog), *MATCH_KEY))
