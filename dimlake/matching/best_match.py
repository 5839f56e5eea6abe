"""Build a fact table with exactly one row per play."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimlake.functions.numbers import finite_or_null
from dimlake.model.facts import select_fact_columns
from dimlake.model.plays import MATCH_KEY, filter_plays, keyed_catalog, with_match_key
from dimlake.operators.joins import lookup_join
from dimlake.operators.selection import (
    ascending,
    distinct_rows,
    drop_null_keys,
    sort_key,
    top_per_key,
)
from dimlake.operators.similarity import with_nearest
from dimlake.workspace import materialize

# Upper bound on the relative error of subtracting two doubles, and a cell size in seconds that
# covers this error for any realistic song length.
_ROUNDING_TOLERANCE = 2.0**-50
_MIN_CELL_SIZE = 2.0**-30


def best_match_songplays(
    events: DataFrame, catalog: DataFrame, shortlist: int = 32
) -> DataFrame:
    """Return one fact row per play, using the matching catalog song closest in duration.

    Null duration differences rank last, and ties are broken by the smallest song and artist id.
    ``n_candidates`` is the number of distinct songs that match the play.

    Most match keys have only a few recordings, which are joined to the plays as a single array. For
    keys with more than ``shortlist``, a sorted scan finds the best recording for each play length.
    Both paths select the same song, so ``shortlist`` only affects performance.
    """
    records = drop_null_keys(keyed_catalog(catalog), "song_id").select(
        *MATCH_KEY,
        finite_or_null(F.col("duration")).alias("length"),
        "song_id",
        "artist_id"
    )
    id_order = ascending("song_id", "artist_id", "length")
    recordings = top_per_key(records, [*MATCH_KEY, "length"], id_order, 1).withColumn(
        "recording", F.struct("length", "song_id", "artist_id")
    )
    shortlists = (
        top_per_key(recordings.drop("position"), MATCH_KEY, id_order, shortlist + 1)
        .groupBy(*MATCH_KEY)
        .agg(F.collect_list("recording").alias("options"))
    )
    song_counts = records.groupBy(*MATCH_KEY).agg(
        F.count_distinct("song_id").alias("n_candidates")
    )
    candidates = materialize(shortlists.join(song_counts, list(MATCH_KEY)))

    plays = with_match_key(filter_plays(events))
    joined = lookup_join(plays, candidates, MATCH_KEY, spread_by="ts")
    overflow_keys = candidates.filter(F.size("options") > shortlist).select(*MATCH_KEY)
    if not overflow_keys.isEmpty():
        nearest = _find_nearest_recordings(plays, recordings, overflow_keys)
        joined = lookup_join(
            joined, nearest, [*MATCH_KEY, "length"], spread_by="ts"
        ).withColumn(
            "options", F.concat("options", F.array_compact(F.array("nearest")))
        )

    matches = joined.withColumn(
        "best", F.array_min(F.transform("options", _rank))
    ).withColumns(
        {"song_id": F.col("best.song_id"), "artist_id": F.col("best.artist_id")}
    )
    return select_fact_columns(
        matches, [F.coalesce("n_candidates", F.lit(0)).alias("n_candidates")]
    )


def _find_nearest_recordings(
    plays: DataFrame, recordings: DataFrame, keys: DataFrame
) -> DataFrame:
    """Find the ``nearest`` recording for each play length of the given match keys.

    Floating-point rounding can make other durations tie with the closest one below or above. Such
    durations are within the rounding error of it, so after bucketing into cells of that width, only
    its own cell and the adjacent cells need to be searched.
    """

    def filter_to_keys(df: DataFrame) -> DataFrame:
        return lookup_join(drop_null_keys(df, "length"), keys, MATCH_KEY, "semi")

    lengths = filter_to_keys(distinct_rows(plays, *MATCH_KEY, "length"))
    candidates = materialize(filter_to_keys(recordings))
    neighbour = F.explode(F.array_compact(F.array("below.length", "above.length")))
    error = F.abs(
        F.col("neighbour") * _ROUNDING_TOLERANCE - F.col("length") * _ROUNDING_TOLERANCE
    )
    probes = materialize(
        with_nearest(lengths, candidates, MATCH_KEY, "length", "recording")
        .select(*MATCH_KEY, "length", neighbour.alias("neighbour"))
        .withColumn(
            "width", F.pow(2, F.ceil(F.log2(F.greatest(error, F.lit(_MIN_CELL_SIZE)))))
        )
    )

    def cell_index(duration_col: str) -> Column:
        return F.rint(F.col(duration_col) / F.col("width"))

    widths = distinct_rows(probes, *MATCH_KEY, "width")
    with_widths = lookup_join(
        candidates.select(*MATCH_KEY, "recording"), widths, MATCH_KEY, "inner"
    )
    probe_cells = F.explode(
        F.array(*(cell_index("neighbour") + offset for offset in (-1, 0, 1)))
    )
    nearby = lookup_join(
        probes.withColumn("cell", probe_cells),
        materialize(with_widths.withColumn("cell", cell_index("recording.length"))),
        [*MATCH_KEY, "width", "cell"],
        "inner",
    )
    nearest = F.min_by("recording", _rank(F.col("recording"))).alias("nearest")
    return materialize(nearby.groupBy(*MATCH_KEY, "length").agg(nearest))


def _rank(recording: Column) -> Column:
    difference = finite_or_null(F.abs(recording["length"] - F.col("length")))
    song_id = recording["song_id"]
    artist_id = recording["artist_id"]
    return F.struct(
        sort_key(difference, song_id, artist_id),
        song_id.alias("song_id"),
        artist_id.alias("artist_id"),
    )
