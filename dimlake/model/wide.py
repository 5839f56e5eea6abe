"""The star schema denormalized into one table, for slicing plays by any dimension without joins."""

from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimlake.functions.times import calendar_parts
from dimlake.model.tables import FACT_SONGPLAYS
from dimlake.operators.joins import join_lookups
from dimlake.operators.selection import sort_key

WIDE_PLAYS = replace(FACT_SONGPLAYS, name="wide_plays").extended(
    "title string, release_year smallint, duration double, artist_name string, "
    "artist_location string, latitude double, longitude double, gender string, "
    "current_level string, hour int, day int, weekday int, week int"
)


def wide_plays(
    facts: DataFrame, songs: DataFrame, artists: DataFrame, users: DataFrame
) -> DataFrame:
    """Enrich facts with song, artist, user and time attributes, keeping exactly one row per fact.

    Duplicate dimension keys resolve to the row that sorts first. Null and unmatched foreign keys
    give null attributes. Time attributes are derived from ``start_time``, so they need no join.
    """
    song_cols = {"title": "title", "release_year": "year", "duration": "duration"}
    geo_cols = {
        "artist_location": "location",
        "latitude": "latitude",
        "longitude": "longitude",
    }
    lookups = [
        _deduplicate_dimension(songs, "song_id", song_cols),
        _deduplicate_dimension(
            artists, "artist_id", {"artist_name": "artist_name", **geo_cols}
        ),
        _deduplicate_dimension(
            users, "user_id", {"gender": "gender", "current_level": "level"}
        ),
    ]
    return join_lookups(facts, lookups).withColumns(calendar_parts(F.col("start_time")))


def _deduplicate_dimension(
    dimension: DataFrame, key: str, attributes: Mapping[str, str]
) -> DataFrame:
    row = F.struct(*(F.col(column).alias(name) for name, column in attributes.items()))
    min_row = F.min_by(row, sort_key(*map(F.col, attributes.values())))
    return dimension.groupBy(key).agg(min_row.alias("row")).select(key, "row.*")
