"""Streaming sources of staged events, with each event's arrival time in ``landed_at``."""

import hashlib
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from dimlake.archive import raw_record_schema
from dimlake.filesystem import FileSystem
from dimlake.functions.times import from_epoch_seconds
from dimlake.sources import text_files
from dimlake.sources.feeds import LOG_FEED, stage
from dimlake.sources.json_lines import parse_lines
from dimlake.workspace import get_shared_dir

logger = logging.getLogger(__name__)

# By default, Spark ignores files more than a week older than the newest file it has seen.
UNLIMITED_FILE_AGE = "36500d"


def stream_log_files(
    spark: SparkSession,
    input_root: str,
    files_per_batch: int | None = None,
    *,
    known: DataFrame | None = None,
    copy_dir: str | None = None,
    max_file_age: str = UNLIMITED_FILE_AGE,
) -> DataFrame:
    """Stream events from the log feed's JSON Lines files, with each event's ``file_path``.

    A file's arrival time is its modification time. Files with names that Spark doesn't support are
    discovered and copied when this function is called, which counts as their arrival; see
    :mod:`dimlake.sources.text_files`.

    Args:
        known: The ``file_path`` values of files to skip without opening them.
        copy_dir: The directory for copies of files with unsupported names. It must stay the same
            across restarts, and is under ``spark.checkpoint.dir`` by default.
        max_file_age: The maximum age relative to the newest file, such as "30d". Spark tracks the
            names of all files within it and ignores older files. Set it to bound memory use.
    """
    unsupported = text_files.list_files(
        spark, f"{input_root}/{LOG_FEED.pattern}"
    ).refused
    if copy_dir is None:
        if unsupported and not spark.conf.get("spark.checkpoint.dir", None):
            logger.warning(
                "without a lasting folder for copies, a restart rereads %s",
                unsupported[0],
            )
        root = FileSystem(spark, input_root).qualified(input_root)
        copy_dir = f"{get_shared_dir(spark)}/copies-{hashlib.sha256(root.encode()).hexdigest()}"
    text_files.copy_with_safe_names(spark, unsupported, copy_dir)

    def stream_lines(pattern: str) -> DataFrame:
        reader = _create_stream_reader(spark, files_per_batch, max_file_age).schema(
            text_files.LINE_SCHEMA
        )
        raw_lines = reader.text(
            pattern, recursiveFileLookup=True, pathGlobFilter="*.json"
        )
        return text_files.with_file_metadata(
            raw_lines.filter(~F.col("_metadata.file_name").contains(":"))
        )

    # Use glob patterns so that the directories don't have to exist yet.
    source_lines = stream_lines(f"{input_root}/{{{LOG_FEED.folder}}}")
    copied_lines = stream_lines(f"{copy_dir}/*")
    file_path = text_files.relative_path(spark, input_root, F.col("_path"))
    lines = source_lines.filter(
        ~file_path.rlike(text_files.UNSUPPORTED_PATH_PATTERN)
    ).union(copied_lines)
    lines = lines.withColumns(
        {
            "file_path": file_path,
            "landed_at": from_epoch_seconds(F.unix_seconds("_modified")),
        }
    )
    if known is not None:
        # Collects one path per file, like Spark's own listing. Unlike a join, a filter prunes files.
        lines = lines.filter(
            ~F.col("file_path").isin([path for (path,) in known.collect()])
        )
    records = parse_lines(lines.filter(LOG_FEED.covers(F.col("file_path"))), LOG_FEED)
    return stage(records, LOG_FEED, carry=["landed_at", "file_path"])


def stream_log_records(
    spark: SparkSession,
    input_dir: str,
    files_per_batch: int | None = None,
    *,
    max_file_age: str = UNLIMITED_FILE_AGE,
) -> DataFrame:
    """Stream staged events from Parquet files of raw log records that include ``landed_at``."""
    reader = _create_stream_reader(spark, files_per_batch, max_file_age).schema(
        raw_record_schema(LOG_FEED)
    )
    return stage(reader.parquet(input_dir), LOG_FEED, carry=["landed_at"])


def _create_stream_reader(
    spark: SparkSession, files_per_batch: int | None, max_age: str
) -> DataStreamReader:
    reader = spark.readStream.option("maxFileAge", max_age)
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )
