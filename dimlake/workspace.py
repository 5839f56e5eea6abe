"""Materialize intermediate results so that they survive executor loss.

A result that several steps read, or that must not change between reads, is written as Parquet
under the shared directory set by ``spark.checkpoint.dir``. Reading it back truncates the
lineage, allows column pruning per consumer, and gives the optimizer accurate size statistics.
"""

import math
import tempfile
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import cache
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from dimlake.filesystem import ManagedDirectory


def get_shared_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors; only local mode has a default."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return _local_temp_dir()


def new_output_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared directory, for use when no output path is given."""
    return ManagedDirectory(spark, get_shared_dir(spark), label).path


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's shuffle partition count, preferring the AQE initial count if set."""
    aqe_initial = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(aqe_initial or spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_task_count(
    spark: SparkSession, total_size: float, max_per_task: int
) -> int:
    """Return a task count that keeps the cores busy and limits each task to ``max_per_task``."""
    parallelism = min(
        spark.sparkContext.defaultParallelism, get_shuffle_partitions(spark)
    )
    return max(parallelism, math.ceil(total_size / max_per_task))


def new_app_temp_path(spark: SparkSession) -> str:
    """Return a unique, fully qualified path that is deleted when the application exits."""
    temp_dir = ManagedDirectory(spark, get_shared_dir(spark), "step")
    temp_dir.make_folder(temp_dir.path)
    temp_dir.remove_at_exit()
    return temp_dir.qualified(f"{temp_dir.path}/rows")


def materialize(frame: DataFrame) -> DataFrame:
    """Materialize a DataFrame to Parquet files that are kept until the application exits."""
    return _materialize_to_parquet(frame, new_app_temp_path(frame.sparkSession))


class Scratch:
    """Temporary storage for a job's intermediate results, deleted when the context exits."""

    def __init__(self, spark: SparkSession):
        self._folder = ManagedDirectory(spark, get_shared_dir(spark), "scratch")

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *error: object) -> None:
        self.close()

    def close(self) -> None:
        self._folder.remove()

    def materialize(self, frame: DataFrame) -> DataFrame:
        """Materialize a DataFrame to Parquet files that are kept until the context exits."""
        return _materialize_to_parquet(frame, self.new_path())

    def new_path(self) -> str:
        """Return a unique, fully qualified path that is deleted when the context exits."""
        return self._folder.qualified(f"{self._folder.path}/{uuid.uuid4().hex}")


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Any]) -> list[Any]:
    """Run independent jobs concurrently so that straggler tasks do not leave executors idle.

    Returns results in submission order. Waits for all jobs before raising the first failure.
    """
    with ThreadPoolExecutor(len(jobs)) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]


@cache
def _local_temp_dir() -> str:
    return f"file:{tempfile.mkdtemp(prefix='dimlake-')}"


def _materialize_to_parquet(frame: DataFrame, path: str) -> DataFrame:
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
