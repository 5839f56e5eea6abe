"""Entity resolution for artist ids that refer to the same artist."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimlake.functions.text import normalize_case
from dimlake.operators.graph import connected_components
from dimlake.operators.joins import lookup_join
from dimlake.operators.selection import distinct_rows, drop_null_keys
from dimlake.workspace import materialize


def artist_identity_groups(catalog: DataFrame) -> DataFrame:
    """Group artist ids that share a name, directly or transitively through aliases.

    Each id is linked only to the minimum id for each of its names. This gives the same components
    as linking every pair of ids that share a name, but needs only one edge per (id, name) pair.
    """
    name = normalize_case(F.col("artist_name")).alias("name")
    aliases = materialize(
        distinct_rows(drop_null_keys(catalog, "artist_id"), "artist_id", name)
    )
    min_ids = (
        drop_null_keys(aliases, "name")
        .groupBy("name")
        .agg(F.min("artist_id").alias("target"))
    )
    edges = lookup_join(aliases, min_ids, ["name"], "inner").withColumnRenamed(
        "artist_id", "source"
    )
    components = connected_components(edges).toDF("artist_id", "component")

    # Each name belongs to a single group, so counting it under its minimum id counts it once.
    name_counts = min_ids.groupBy(F.col("target").alias("artist_id")).agg(
        F.count("*").alias("names")
    )
    members = materialize(
        distinct_rows(aliases, "artist_id")
        .join(components, "artist_id", "left")
        .join(name_counts, "artist_id", "left")
        .select(
            "artist_id", F.coalesce("component", "artist_id").alias("group_id"), "names"
        )
    )
    groups = members.groupBy("group_id").agg(
        F.count("*").alias("n_ids"),
        F.coalesce(F.sum("names"), F.lit(0)).alias("n_names"),
    )
    return lookup_join(members, groups, ["group_id"]).select(
        "artist_id", *groups.columns
    )
