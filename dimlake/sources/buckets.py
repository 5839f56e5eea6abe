"""Hash-bucketed tables where a merge rewrites only the affected buckets."""

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimlake.operators.joins import split_by_keys
from dimlake.sources.lake import Lake
from dimlake.sources.layout import Table
from dimlake.workspace import Scratch

N_BUCKETS = 16


def bucketed(table: Table) -> Table:
    """Return the table's storage definition, partitioned by the hash bucket of its key."""
    return replace(table.extended("bucket int"), partition_by=("bucket",))


class BucketStore:
    """A keyed table with atomic upserts: after a failure, readers never see a partial merge.

    Args:
        n_buckets: Bucket count for a new table; aim for about 1 GB each. Existing tables keep theirs.
    """

    def __init__(self, lake: Lake, table: Table, n_buckets: int = N_BUCKETS):
        self._lake = lake
        self._table = bucketed(table)
        self._n_buckets = n_buckets

    def read(self) -> DataFrame:
        """Read the table, returning an empty DataFrame before the first merge."""
        stored_df = self._lake.read_partitions(
            self._table, self._lake.partitions(self._table)
        )
        return stored_df.drop("bucket")

    def merge(
        self, source_df: DataFrame, combine: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Upsert ``source_df``, using ``combine`` to merge new and existing rows that share a key.

        ``combine`` must process each key independently. It is first applied to ``source_df`` alone.
        """
        lake, table = self._lake, self._table
        lake.recover(table)
        bucket = F.pmod(F.hash(*table.key), self._stored_count())
        with Scratch(lake.spark) as scratch:
            updates_df = scratch.materialize(
                combine(source_df).withColumn("bucket", bucket)
            )
            partitions = table.partitions_of(updates_df)
            matched_df, unmatched_df = split_by_keys(
                lake.read_partitions(table, partitions), updates_df, table.key
            )
            merged_df = combine(
                matched_df.unionByName(updates_df).drop("bucket")
            ).withColumn("bucket", bucket)
            lake.replace_partitions(
                table, partitions, merged_df.unionByName(unmatched_df)
            )

    def _stored_count(self) -> int:
        fs = self._lake.files
        metadata_dir = f"{self._lake.root}/_buckets/{self._table.name}"
        if not fs.names(metadata_dir):
            fs.write_text(f"{metadata_dir}/{self._n_buckets}")
        return int(fs.names(metadata_dir)[0])
