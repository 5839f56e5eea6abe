"""Ad hoc SQL and individual load steps, run on a feed archive; see :mod:`dimlake.archive`.

Use these to debug a table by inspecting the output of each operator or conversion.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimlake.archive import Archive
from dimlake.functions import numbers, times
from dimlake.model.plays import with_match_key
from dimlake.operators import cleaning, selection
from dimlake.operators.adhoc import run_sql
from dimlake.operators.keys import with_sequential_key
from dimlake.sources.feeds import LOG_FEED, SONG_FEED

# Pre-aggregate events by artist so that popular artists do not skew the catalog join.
TRAFFIC_BY_PAGE = """
    WITH traffic AS (
        SELECT page, status, count(*) AS n_events, count(DISTINCT user_id) AS n_users,
               max(ts) AS last_ts
        FROM stage
        GROUP BY page, status
    ),
    by_artist AS (
        SELECT page, status, upper(artist) AS artist_key, count(*) AS n_events
        FROM stage
        GROUP BY ALL
    ),
    known AS (
        SELECT page, status, sum(n_events) AS n_known_artist
        FROM by_artist
        JOIN (SELECT DISTINCT upper(artist_name) AS artist_key FROM stage_song_data)
            USING (artist_key)
        GROUP BY page, status
    )
    SELECT t.page, t.status, n_events, n_users, coalesce(n_known_artist, 0) AS n_known_artist,
           last_ts
    FROM traffic AS t
    LEFT JOIN known AS k ON t.page <=> k.page AND t.status <=> k.status
"""

SONGS_BY_YEAR = """
    WITH dated AS (SELECT * FROM stage WHERE year IS NOT NULL)
    SELECT year, count(DISTINCT song_id) AS n_songs, max(duration) AS longest
    FROM dated
    GROUP BY 1
"""


def sql_over_staged_feeds(
    spark: SparkSession,
    archive_dir: str,
    statement: str = TRAFFIC_BY_PAGE,
    stage: DataFrame | None = None,
) -> DataFrame:
    """Register both staged feeds as ``stage_log_data`` and ``stage_song_data``, and run SQL.

    In the statement, ``stage`` refers to the given DataFrame, or to the staged events by default.
    """
    archive = Archive(spark, archive_dir)
    events = archive.events.drop("landed_at")
    events.createOrReplaceTempView(LOG_FEED.view)
    archive.catalog.drop("landed_at").createOrReplaceTempView(SONG_FEED.view)
    return run_sql(events if stage is None else stage, statement)


def sql_over_frame(
    spark: SparkSession, archive_dir: str, statement: str = SONGS_BY_YEAR
) -> DataFrame:
    """Run SQL in which ``stage`` refers to the song dimension."""
    return run_sql(Archive(spark, archive_dir).songs, statement)


def preview_rows(spark: SparkSession, archive_dir: str, n: int = 20) -> DataFrame:
    """Return the first ``n`` rows of the song dimension in key order."""
    return selection.preview_rows(Archive(spark, archive_dir).songs, ["song_id"], n)


def trim_strings(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Trim leading and trailing spaces from the raw log's values."""
    return cleaning.trim_strings(Archive(spark, archive_dir).records(LOG_FEED))


def blank_to_null(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Replace blank values in the raw log with null."""
    return cleaning.blanks_to_null(Archive(spark, archive_dir).records(LOG_FEED))


def require_keys(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return the staged catalog records with non-null ``song_id`` and ``artist_id``."""
    return selection.drop_null_keys(
        Archive(spark, archive_dir).catalog, "song_id", "artist_id"
    )


def distinct_rows(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return the distinct combinations of user, level and location in the log."""
    events = Archive(spark, archive_dir).events
    return selection.distinct_rows(events, "user_id", "level", "location")


def group_max(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return the latest event timestamp for each user."""
    events = selection.drop_null_keys(Archive(spark, archive_dir).events, "user_id")
    return selection.group_max(events, ["user_id"], "ts")


def rows_at_group_max(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return the pages and levels logged at each user's latest timestamp."""
    events = Archive(spark, archive_dir).events.select("user_id", "ts", "page", "level")
    return selection.rows_at_group_max(events, ["user_id"], "ts")


def latest_per_key(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return the latest release for each artist."""
    catalog = selection.drop_null_keys(Archive(spark, archive_dir).catalog, "artist_id")
    releases = catalog.select("artist_id", "year", "song_id", "title")
    return selection.latest_per_key(
        releases, ["artist_id"], ["year"], ["song_id", "title"]
    )


def sort_by_key(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Sort the song dimension by ``song_id``."""
    return selection.sort_by_key(Archive(spark, archive_dir).songs, "song_id")


def surrogate_key(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Add a gap-free ``song_key`` to the song dimension, unique even when ``song_id`` is not."""
    songs = Archive(spark, archive_dir).songs
    return with_sequential_key(songs, "song_key", selection.ascending(*songs.columns))


def lenient_cast(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return the log's numeric fields before and after casting."""
    types = {
        "userid": "bigint",
        "iteminsession": "int",
        "status": "smallint",
        "length": "double",
    }
    casts = {
        f"{name}_value": numbers.lenient_cast(F.col(name), dtype)
        for name, dtype in types.items()
    }
    return (
        Archive(spark, archive_dir).records(LOG_FEED).select(*types).withColumns(casts)
    )


def epoch_ms_to_time(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return each event time as the raw value, a UTC timestamp and a formatted string."""
    event_time = times.epoch_ms_to_time(F.col("ts"))
    converted = (
        Archive(spark, archive_dir)
        .records(LOG_FEED)
        .select("ts", event_time.alias("event_time"))
    )
    return converted.withColumn("time_text", F.col("event_time").cast("string"))


def calendar_parts(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return the calendar attributes of each event with a non-null timestamp."""
    events = selection.drop_null_keys(Archive(spark, archive_dir).events, "ts").select(
        "ts", "page"
    )
    return events.withColumns(times.calendar_parts(F.col("ts")))


def normalize_case(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return each catalog record's artist and title with the match key derived from them."""
    names = Archive(spark, archive_dir).catalog.select(
        "song_id", "artist_name", "title"
    )
    return with_match_key(names, "artist_name", "title")


def sentinel_to_null(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return each catalog record's year before and after replacing the sentinel 0 with null."""
    known_year = numbers.sentinel_to_null(F.col("year")).alias("known_year")
    return Archive(spark, archive_dir).catalog.select("song_id", "year", known_year)
