"""Compaction of the small files produced by frequent loads."""

import math
from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimlake.analytics.measures import n_listeners
from dimlake.model.tables import FACT_SONGPLAYS
from dimlake.sources.lake import Lake
from dimlake.sources.layout import Table

# Range boundaries are sampled, so file sizes vary; leave headroom below the row limit.
_TARGET_FILL = 0.75

# A partition with up to this many times its target number of files is not worth rewriting.
_MAX_FILE_COUNT_RATIO = 1.2

_FILE_COUNT_SCHEMA = pa.schema(
    {"partition": pa.string(), "files_before": pa.int64(), "files_after": pa.int64()}
)


@dataclass(frozen=True)
class FileCount:
    """The number of data files in a partition before and after compaction."""

    partition: str
    files_before: int
    files_after: int


def compact(
    lake: Lake, table: Table, rows_per_file: int = 1_000_000
) -> list[FileCount]:
    """Compact partitions, where needed, into files of at most ``rows_per_file`` rows.

    The new files are sorted by key and cover disjoint key ranges, and a partition has at most twice
    the minimum number of files. Data is preserved, including columns that ``table`` does not
    declare. An interrupted run neither loses nor duplicates rows; see :mod:`dimlake.sources.lake`.
    """
    lake.recover(table)
    file_counts = {
        folder: len(lake.data_files(table, folder)) for folder in lake.partitions(table)
    }
    partition_stats = (
        lake.read(table)
        .select(
            table.partition_folder().alias("partition"),
            F.input_file_name().alias("file"),
        )
        .groupBy("partition", "file")
        .count()
        .groupBy("partition")
        .agg(F.sum("count"), F.max("count"))
    )
    target_counts = {}
    for partition, num_rows, max_file_rows in partition_stats.collect():
        target = _target_file_count(num_rows, rows_per_file)
        if (
            max_file_rows > rows_per_file
            or file_counts[partition] > _MAX_FILE_COUNT_RATIO * target
        ):
            target_counts[partition] = target

    if target_counts:
        to_compact = sorted(target_counts)
        stored_table = replace(
            lake.as_stored(table, to_compact), rows_per_file=rows_per_file
        )
        lake.replace_partitions(
            stored_table,
            to_compact,
            lake.read_partitions(stored_table, to_compact),
            files=target_counts,
        )
    return [
        FileCount(partition, files_before, len(lake.data_files(table, partition)))
        for partition, files_before in file_counts.items()
    ]


def compaction_report(lake: Lake, file_counts: Sequence[FileCount]) -> DataFrame:
    """Report monthly row, listener and song counts with pre- and post-compaction file counts."""
    file_counts_df = lake.spark.createDataFrame(
        pa.Table.from_pylist(
            [asdict(count) for count in file_counts], _FILE_COUNT_SCHEMA
        )
    )
    monthly_stats = (
        lake.read(FACT_SONGPLAYS)
        .groupBy(*FACT_SONGPLAYS.partition_by)
        .agg(
            F.count("*").alias("n_rows"),
            n_listeners(),
            F.count_distinct("song_id").alias("n_songs"),
        )
        .withColumn("partition", FACT_SONGPLAYS.partition_folder())
    )
    return monthly_stats.join(file_counts_df, "partition").drop("partition")


def _target_file_count(num_rows: int, rows_per_file: int) -> int:
    return (
        1
        if num_rows <= rows_per_file
        else math.ceil(num_rows / (rows_per_file * _TARGET_FILL))
    )
