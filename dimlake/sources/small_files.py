"""An Arrow-based writer for string-partitioned tables on a locally mounted filesystem.

Without its native library, Hadoop spawns a ``chmod`` process for every directory, file and checksum
file it creates there, which costs many times more than writing a few rows. To avoid this, Spark
repartitions and sorts the rows as usual, and each task then writes its files with Arrow.
"""

import re
import sys
import uuid
from collections.abc import Iterator
from itertools import chain, groupby, pairwise
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, NumericType, StringType, TimestampNTZType

from dimlake.filesystem import FileSystem
from dimlake.sources.layout import NULL_PARTITION, Table
from dimlake.sources.text_files import absolute_path

# The types and codecs that Arrow and Spark write compatibly.
_SUPPORTED_TYPES = (StringType, NumericType, BooleanType, TimestampNTZType)
_CODECS = ("snappy", "zstd", "gzip")

# The characters that are percent-encoded in partition directory names.
_ESCAPE_PATTERN = re.compile(r"""[\x01-\x1f\x7f"#%'*/:=?\\{\[\]^]""")

# Serialize this module with each task, so executors don't need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def should_write_small_files(df: DataFrame, table: Table, path: str) -> bool:
    """Return whether :func:`write_small_files` supports this write and would speed it up."""
    return (
        bool(table.text_partitions)
        and not table.partition_by[0].startswith(("_", "."))
        and table.rows_per_file > 0
        and len(table.names) > len(table.partition_by)
        and all(isinstance(field.dataType, _SUPPORTED_TYPES) for field in df.schema)
        and _get_codec(df) in _CODECS
        and FileSystem(df.sparkSession, path).qualified(path).startswith("file:")
    )


def write_small_files(df: DataFrame, table: Table, path: str) -> None:
    """Write repartitioned, sorted rows to a new ``path``, using Spark's partition layout.

    Each file is renamed into place once complete. All attempts of a task use the same file names,
    so retries don't duplicate rows. Partial files from aborted attempts remain under ``_drafts``.
    """
    base_path = absolute_path(df.sparkSession, path)
    job_id = uuid.uuid4()
    codec = _get_codec(df)
    partition_by = table.partition_by
    rows_per_file = table.rows_per_file
    options = {"compression": codec, "store_schema": False, "write_page_checksum": True}

    def write_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local_fs = fs.LocalFileSystem()
        task = TaskContext.get()
        temp_dir = f"{base_path}/_drafts/{task.taskAttemptId()}"
        local_fs.create_dir(temp_dir)
        keyed_chunks = _pieces(batches, partition_by, rows_per_file)
        for (partition_path, file_index), group in groupby(
            keyed_chunks, key=itemgetter(0)
        ):
            chunks = map(itemgetter(1), group)
            first_chunk = next(chunks)
            with local_fs.open_output_stream(
                f"{temp_dir}/file", None, buffer_size=1 << 16
            ) as stream:
                with pq.ParquetWriter(stream, first_chunk.schema, **options) as writer:
                    for chunk in chain([first_chunk], chunks):
                        writer.write_batch(chunk)
            file_name = f"part-{task.partitionId():05}-{job_id}.c{file_index:03}.{codec}.parquet"
            local_fs.create_dir(f"{base_path}/{partition_path}")
            local_fs.move(
                f"{temp_dir}/file", f"{base_path}/{partition_path}/{file_name}"
            )
        yield from ()

    output_df = df.withColumns(
        {name: F.col(name).cast("string") for name in partition_by}
    )
    output_df.mapInArrow(write_batches, "unused int").write.format("noop").mode(
        "append"
    ).save()


def _get_codec(df: DataFrame) -> str:
    return df.sparkSession.conf.get("spark.sql.parquet.compression.codec").lower()


def _pieces(
    batches: Iterator[pa.RecordBatch], partition_by: tuple[str, ...], rows_per_file: int
) -> Iterator[tuple[tuple[str, int], pa.RecordBatch]]:
    """Split sorted batches into chunks, each keyed by its partition path and output file index."""
    runs = (
        run for batch in batches for run in _split_by_partition(batch, partition_by)
    )
    for partition_path, group in groupby(runs, key=itemgetter(0)):
        offset = 0
        for _, run in group:
            while run.num_rows:
                file_index, rows_in_file = divmod(offset, rows_per_file)
                chunk = run.slice(0, rows_per_file - rows_in_file)
                yield (partition_path, file_index), chunk
                offset, run = offset + chunk.num_rows, run.slice(chunk.num_rows)


def _split_by_partition(
    batch: pa.RecordBatch, partition_by: tuple[str, ...]
) -> Iterator[tuple[str, pa.RecordBatch]]:
    """Yield the path and rows of each run of equal partition values, without partition columns."""
    run_ends = (
        pc.run_end_encode(batch[name]).run_ends.to_pylist() for name in partition_by
    )
    boundaries = set(chain.from_iterable(run_ends))
    data = batch.select(
        [name for name in batch.schema.names if name not in partition_by]
    )
    for start, end in pairwise([0, *sorted(boundaries)]):
        dir_names = (
            _partition_dir_name(name, batch[name][start].as_py())
            for name in partition_by
        )
        yield "/".join(dir_names), data.slice(start, end - start)


def _partition_dir_name(column: str, value: str | None) -> str:
    parts = column, value or NULL_PARTITION
    return "=".join(
        _ESCAPE_PATTERN.sub(lambda match: f"%{ord(match[0]):02X}", part)
        for part in parts
    )
