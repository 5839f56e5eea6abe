"""Deliver small lookup results to the tasks of a scan, to avoid shuffling the corpus.

A first scan emits lookup requests, such as words that need ids, and Spark shuffles and resolves
them. The results are written to shared storage, partitioned by the requesting task's partition id,
and that task reads them in a second scan. File inputs are partitioned the same way on every read,
but other inputs may not be, so each caller has an exact fallback for rows with a missing result.
"""

from dataclasses import dataclass
from urllib.parse import quote

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

TASK_COLUMN = "task"

# Hadoop URI schemes that have a different name in Arrow.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow file system and path for a fully qualified Hadoop path."""
    scheme, _, location = uri.partition(":")
    return fs.FileSystem.from_uri(
        f"{_ARROW_SCHEMES.get(scheme, scheme)}:{quote(location, '/:@')}"
    )


@dataclass(frozen=True)
class Inbox:
    """Rows partitioned by ``task``, stored as Parquet files so they survive executor loss."""

    folder: str
    schema: pa.Schema

    @classmethod
    def store(cls, df: DataFrame, folder: str) -> "Inbox":
        """Write rows that are already partitioned by task to a new, fully qualified directory."""
        df.write.partitionBy(TASK_COLUMN).parquet(folder, compression="zstd")
        return cls(folder, to_arrow_schema(df.drop(TASK_COLUMN).schema))

    @classmethod
    def send(cls, df: DataFrame, folder: str) -> "Inbox":
        """Repartition rows by task and write them to ``folder``."""
        return cls.store(df.repartition(TASK_COLUMN), folder)

    def read(self, partition_id: int) -> pa.Table:
        """Read the rows for one task. Call this from within that task."""
        filesystem, path = resolve_filesystem(self.folder)
        files = filesystem.get_file_info(
            fs.FileSelector(
                f"{path}/{TASK_COLUMN}={partition_id}", allow_not_found=True
            )
        )
        tables = []
        for file in files:
            if file.extension == "parquet":
                with pq.ParquetFile(file.path, filesystem=filesystem) as reader:
                    tables.append(reader.read(use_threads=False))
        return pa.concat_tables(tables) if tables else self.schema.empty_table()
