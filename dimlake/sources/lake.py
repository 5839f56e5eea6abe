"""A directory of plain Parquet tables with crash-safe writes.

A full replacement uses Spark's overwrite mode, and the table is marked incomplete until the write
finishes. An incremental change (an append or a partition overwrite) takes three steps:

1. Stage: write the rows under ``_staging/``.
2. Commit: record the change in a manifest under ``_pending/<table>/``, making it visible.
3. Apply: update the table directory and move the manifest to ``<table>/_applied/``.

A failure before step 2 leaves the table unchanged. After step 2, :meth:`Lake.read` returns the full
change, and the next writer completes step 3. Each table supports only one writer at a time.

Step 3 moves appended files into the table. Replaced partitions are rewritten from the staged rows,
because only Spark's overwrite ever deletes old files, and a failure during it must not lose data.
"""

import json
import logging
import uuid
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import asdict, dataclass, replace

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from dimlake.filesystem import FileSystem, ManagedDirectory
from dimlake.sources.layout import (
    Table,
    arrange,
    arrange_by_file_counts,
    original_value_column,
    sanitize_partition_values,
)
from dimlake.sources.small_files import should_write_small_files, write_small_files
from dimlake.workspace import new_output_path

logger = logging.getLogger(__name__)

_SUCCESS_MARKER = "_SUCCESS"
_SUCCESS_MARKER_CONF = "mapreduce.fileoutputcommitter.marksuccessfuljobs"
_REPLACING = "_REPLACING"
_REFRESHING = "_REFRESHING"
_PARALLEL_MOVES = 16
_SPARK_TEMP_DIR_PREFIXES = ("_temporary", ".spark-staging-")


class IncompleteTableError(RuntimeError):
    """Raised when a table is missing or the job overwriting it did not finish."""

    def __init__(self, path: str):
        super().__init__(f"{path} is missing or was not written to its end")


@dataclass(frozen=True)
class _ChangeManifest:
    """Metadata for a staged change. ``replaces`` lists partition paths, or is None for appends."""

    folder: str
    columns: str
    rows_per_file: int
    replaces: list[str] | None
    files: dict[str, int] | None


class Lake:
    """Reads and writes the tables under ``root``, which may be any URI that Spark can write to."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self.files = FileSystem(spark, self.root)
        self._refreshing: set[str] = set()

    def path(self, table: Table) -> str:
        return f"{self.root}/{table.name}"

    def exists(self, table: Table) -> bool:
        """Return whether a complete table is available to read."""
        return self._is_complete(table) or bool(self._pending(table))

    def read(self, table: Table) -> DataFrame:
        """Read the table with its declared schema. Supports partition pruning.

        Raises:
            IncompleteTableError: If the table is missing or only partially written.
        """
        self._refuse_stopped_refresh(table)
        pending = self._pending(table)
        if self._is_complete(table) or (
            pending and self.files.exists(self.path(table))
        ):
            df = self._scan(table, self.path(table))
        elif pending:
            df = empty_frame(self.spark, table.schema)
        else:
            raise IncompleteTableError(self.path(table))

        for change in pending.values():
            if change.replaces is not None:
                df = df.filter(~table.partition_folder().isin(change.replaces))
            df = df.unionByName(self._scan(table, self._staged_rows(change)))
        return df

    def read_partitions(self, table: Table, partitions: Sequence[str]) -> DataFrame:
        """Read the given partitions, skipping missing ones, without listing the rest of the table.

        Returns no rows if the table was never written, and raises if it is partially written.
        """
        if self._pending(table):
            return self.read(table).filter(
                table.partition_folder().isin(list(partitions))
            )
        self._refuse_remains(table)
        self._refuse_stopped_refresh(table)
        partition_paths = [
            f"{self.path(table)}/{partition}" for partition in partitions
        ]
        partition_paths = [path for path in partition_paths if self.files.exists(path)]
        if not partition_paths:
            return empty_frame(self.spark, table.schema)
        return self._scan(table, self.path(table), partition_paths)

    def partitions(self, table: Table) -> list[str]:
        """List the table's partition directories, or ``[""]`` for an unpartitioned table."""
        base_paths = [
            self.path(table),
            *map(self._staged_rows, self._pending(table).values()),
        ]
        return sorted(
            {
                partition
                for path in base_paths
                for partition in self._partition_folders(table, path)
            }
        )

    def data_files(self, table: Table, partition: str = "") -> list[str]:
        """List the data file names in a partition directory."""
        return self.files.names(f"{self.path(table)}/{partition}")

    def leftovers(self) -> list[str]:
        """List temp directories orphaned by failed runs, which hold copies of data until deleted.

        Call this only when no job is writing, because a running job's directories look the same.
        Staged data for pending changes is still needed and is excluded.
        """
        pending_root = f"{self.root}/_pending"
        staging_root = f"{self.root}/_staging"
        referenced_dirs = {
            change.folder
            for name in self.files.names(pending_root)
            for change in self._read_notes(f"{pending_root}/{name}").values()
        }
        return [
            f"{staging_root}/{name}"
            for name in self.files.names(staging_root)
            if name not in referenced_dirs
        ] + [
            f"{self.root}/{table_name}/{name}"
            for table_name in self.files.names(self.root)
            for name in self.files.names(f"{self.root}/{table_name}", hidden=True)
            if name.startswith(_SPARK_TEMP_DIR_PREFIXES)
        ]

    def write(
        self,
        table: Table,
        rows: DataFrame,
        mode: str = "overwrite",
        *,
        files: int | None = None,
        arranged: bool = False,
    ) -> None:
        """Write a table using a Spark save mode, with rows sorted by key within each file.

        Args:
            mode: "overwrite" replaces the whole table, including partitions absent from ``rows``;
                "append" adds to it. If the table exists, "ignore" is a no-op and "error" raises.
            files: The number of write tasks; see :func:`arrange`.
            arranged: Skip the shuffle because :func:`arrange` was already applied to ``rows``.
        """
        if mode in ("overwrite", "append"):
            self.recover(table)
        elif mode == "ignore" and self.files.exists(self.path(table)):
            return
        rows = self._storable(table, rows)
        if not arranged:
            rows = arrange(rows, table, files=files)

        if mode == "append":
            self._commit(table, rows, f"append-{uuid.uuid4().hex}")
        elif (
            mode == "overwrite"
            and not arranged
            and should_write_small_files(rows, table, self.root)
        ):
            self._overwrite_with_small_files(table, rows)
        elif mode == "overwrite":
            with self._replacing(table):
                _create_overwrite_writer(rows, table).parquet(self.path(table))
        else:
            _create_writer(rows, table).mode(mode).parquet(self.path(table))
            self._mark_complete(table)
        logger.info(
            "wrote %s, partitioned by %s", self.path(table), list(table.partition_by)
        )

    @contextmanager
    def refreshing(self, tables: Sequence[Table]) -> Iterator[None]:
        """Mark tables unavailable to other clients until the block that overwrites them succeeds.

        They stay unavailable after a failure, so readers cannot join refreshed and stale tables.
        """
        for table in tables:
            self.files.write_text(f"{self._notes(table)}/{_REFRESHING}")
        self._refreshing = {table.name for table in tables}
        try:
            yield
        finally:
            self._refreshing = set()
        for table in tables:
            self.files.move(
                f"{self._notes(table)}/{_REFRESHING}", f"{self.path(table)}/_REFRESHED"
            )

    def create_if_missing(self, table: Table) -> None:
        """Create an empty table if none exists, raising if a partially written one is found."""
        self._refuse_stopped_refresh(table)
        self._refuse_remains(table)
        self._mark_complete(table)

    def changes(self, table: Table) -> set[str]:
        """Return the names of the changes committed since the last full overwrite."""
        return {
            *self.files.names(f"{self.path(table)}/_applied"),
            *self._pending(table),
        }

    def has_change(self, table: Table, name: str) -> bool:
        """Return whether the named change has been committed since the last full overwrite."""
        is_applied = self.files.exists(f"{self.path(table)}/_applied/{name}")
        return is_applied or name in self._pending(table)

    def append_once(
        self,
        table: Table,
        rows: DataFrame,
        name: str,
        *,
        arranged: bool = False,
        on_staged: Callable[[DataFrame], None] | None = None,
    ) -> None:
        """Append rows atomically and idempotently, skipping if ``name`` is already committed.

        Args:
            on_staged: Callback invoked with the staged rows just before the commit.
        """
        self.recover(table)
        if not self.has_change(table, name):
            rows = self._storable(table, rows)
            rows = rows if arranged else arrange(rows, table)
            self._commit(table, rows, name, on_staged=on_staged)

    def replace_partitions(
        self,
        table: Table,
        partitions: Sequence[str],
        rows: DataFrame,
        *,
        name: str | None = None,
        files: dict[str, int] | None = None,
        on_staged: Callable[[DataFrame], None] | None = None,
    ) -> None:
        """Overwrite the given partitions, plus any others present in ``rows``.

        ``rows`` may be read from the target table itself. Files in all other partitions are left
        untouched.

        Args:
            name: Idempotency key; a named change is committed only once.
            files: The number of key ranges, and therefore output files, for each partition.
            on_staged: Callback invoked with the staged rows just before the commit.
        """
        self.recover(table)
        if table.text_partitions:
            raise ValueError(
                f"{table.name} is partitioned by text and can only be replaced whole"
            )
        name = name or f"replace-{uuid.uuid4().hex}"
        if not self.has_change(table, name):
            rows = rows.select(*table.names)
            self._commit(table, rows, name, partitions, files, on_staged)

    def as_stored(self, table: Table, partitions: Sequence[str]) -> Table:
        """Return the table definition extended with any extra columns found in these partitions.

        Call this before rewriting rows whose stored schema is unknown, to avoid dropping columns.
        """
        partition_paths = [
            f"{self.path(table)}/{partition}" for partition in partitions
        ]
        stored_schema = (
            self.spark.read.option("mergeSchema", True).parquet(*partition_paths).schema
        )
        declared_names = table.names
        extra_fields = [
            field for field in stored_schema if field.name not in declared_names
        ]
        return (
            table.extended(StructType(extra_fields).toDDL()) if extra_fields else table
        )

    def recover(self, table: Table) -> None:
        """Finish applying any changes left pending by an interrupted job."""
        for name, change in self._pending(table).items():
            logger.warning(
                "finishing the interrupted change %s of %s", name, table.name
            )
            self._apply(table, name, change)

    @contextmanager
    def _replacing(self, table: Table) -> Iterator[None]:
        # Spark deletes old files one by one, so the old _SUCCESS marker may outlive the data.
        self.files.write_text(f"{self._notes(table)}/{_REPLACING}")
        yield
        self._mark_complete(table)
        self.files.move(
            f"{self._notes(table)}/{_REPLACING}", f"{self.path(table)}/_REPLACED"
        )

    def _overwrite_with_small_files(self, table: Table, rows: DataFrame) -> None:
        """Stage all files, truncate the table via Spark, then move the top-level directories in."""
        staging_dir = ManagedDirectory(self.spark, f"{self.root}/_staging", table.name)
        try:
            write_small_files(rows, table, staging_dir.path)
            with self._replacing(table):
                truncate_writer = _create_overwrite_writer(
                    empty_frame(self.spark, table.schema), table
                )
                truncate_writer.option(_SUCCESS_MARKER_CONF, False).parquet(
                    self.path(table)
                )
                for name in self.files.names(staging_dir.path):
                    self.files.move(
                        f"{staging_dir.path}/{name}", f"{self.path(table)}/{name}"
                    )
        finally:
            staging_dir.remove()

    def _storable(self, table: Table, rows: DataFrame) -> DataFrame:
        projected_df = rows.select(*table.names)
        return sanitize_partition_values(
            projected_df, table, self.files.allows_unicode_names()
        )

    def _refuse_stopped_refresh(self, table: Table) -> None:
        has_refresh_marker = self.files.exists(f"{self._notes(table)}/{_REFRESHING}")
        if has_refresh_marker and table.name not in self._refreshing:
            raise IncompleteTableError(self.root)

    def _refuse_remains(self, table: Table) -> None:
        artifact_paths = self.path(table), f"{self._notes(table)}/{_REPLACING}"
        if any(map(self.files.exists, artifact_paths)) and not self._is_complete(table):
            raise IncompleteTableError(self.path(table))

    def _commit(
        self,
        table: Table,
        rows: DataFrame,
        name: str,
        replaced_partitions: Sequence[str] | None = None,
        files: dict[str, int] | None = None,
        on_staged: Callable[[DataFrame], None] | None = None,
    ) -> None:
        if not name[:1].isalnum() or "/" in name or ":" in name:
            raise ValueError(
                f"{name!r} cannot name a change, because it cannot name a file"
            )
        self.create_if_missing(table)
        staging_dir = ManagedDirectory(self.spark, f"{self.root}/_staging", table.name)
        staged_path = f"{staging_dir.path}/rows"
        try:
            _create_writer(rows, table).parquet(staged_path)
            if on_staged:
                on_staged(self._scan(table, staged_path))
        except Exception:
            staging_dir.remove()
            raise
        if replaced_partitions is not None:
            replaced_partitions = sorted(
                {*replaced_partitions, *self._partition_folders(table, staged_path)}
            )
        dir_name = staging_dir.path.rpartition("/")[2]
        change = _ChangeManifest(
            dir_name, table.columns, table.rows_per_file, replaced_partitions, files
        )
        manifest_path = f"{self._staged_rows(change)}/_NOTE"
        self.files.write_text(manifest_path, json.dumps(asdict(change)))
        self.files.move(manifest_path, f"{self._notes(table)}/{name}")
        self._apply(table, name, change)
        staging_dir.remove()

    def _apply(self, table: Table, name: str, change: _ChangeManifest) -> None:
        """Apply a staged change to the table. Idempotent, so safe to retry after any failure."""
        table = replace(
            table, columns=change.columns, rows_per_file=change.rows_per_file
        )
        if change.replaces is None:
            self._move_files_in(table, self._staged_rows(change))
        else:
            self._overwrite_partitions(table, change)
        self._mark_complete(table)
        self.files.move(
            f"{self._notes(table)}/{name}", f"{self.path(table)}/_applied/{name}"
        )

    def _move_files_in(self, table: Table, staged_path: str) -> None:
        def list_paths_to_move(partition: str) -> list[str]:
            """Return the directory for a new partition, or the staged files for an existing one."""
            if not self.files.exists(f"{self.path(table)}/{partition}"):
                return [partition]
            return [
                f"{partition}/{name}"
                for name in self.files.names(f"{staged_path}/{partition}")
            ]

        def move_to_table(relative_path: str) -> None:
            self.files.move(
                f"{staged_path}/{relative_path}", f"{self.path(table)}/{relative_path}"
            )

        partitions = self._partition_folders(table, staged_path)
        paths_to_move = [
            path for partition in partitions for path in list_paths_to_move(partition)
        ]
        # Move in parallel, because each move on an object store is a blocking server-side copy.
        with ThreadPoolExecutor(_PARALLEL_MOVES) as pool:
            list(pool.map(move_to_table, paths_to_move))

    def _overwrite_partitions(self, table: Table, change: _ChangeManifest) -> None:
        staged_path = self._staged_rows(change)
        staged_partitions = self._partition_folders(table, staged_path)
        df = self._scan(table, staged_path)
        df = (
            arrange_by_file_counts(df, table, change.files)
            if change.files
            else arrange(df, table)
        )
        writer = _create_writer(df, table).option("partitionOverwriteMode", "dynamic")
        writer.mode("overwrite").parquet(self.path(table))

        # Dynamic partition overwrite skips partitions with no new rows, so clear those explicitly.
        for partition in set(change.replaces) - set(staged_partitions):
            if self.data_files(table, partition):
                empty_df = empty_frame(self.spark, table.schema).drop(
                    *table.partition_by
                )
                empty_df.write.mode("overwrite").parquet(
                    f"{self.path(table)}/{partition}"
                )

    def _scan(
        self, table: Table, base_path: str, partition_paths: Sequence[str] = ()
    ) -> DataFrame:
        schema = StructType(list(table.schema))
        columns = {name: F.col(name) for name in table.names}
        for name in table.text_partitions:
            schema.add(original_value_column(name), StringType())
            columns[name] = F.coalesce(original_value_column(name), name).alias(name)
        reader = self.spark.read.schema(schema).option("basePath", base_path)
        return reader.parquet(*(partition_paths or [base_path])).select(
            *columns.values()
        )

    def _partition_folders(self, table: Table, base_path: str) -> list[str]:
        partitions = [""]
        for _ in table.partition_by:
            partitions = [
                f"{parent}/{name}".lstrip("/")
                for parent in partitions
                for name in self.files.names(f"{base_path}/{parent}")
            ]
        return partitions

    def _notes(self, table: Table) -> str:
        return f"{self.root}/_pending/{table.name}"

    def _pending(self, table: Table) -> dict[str, _ChangeManifest]:
        return self._read_notes(self._notes(table))

    def _read_notes(self, manifest_dir: str) -> dict[str, _ChangeManifest]:
        return {
            name: _ChangeManifest(
                **json.loads(self.files.read_text(f"{manifest_dir}/{name}"))
            )
            for name in self.files.names(manifest_dir)
        }

    def _staged_rows(self, change: _ChangeManifest) -> str:
        staged_path = f"{self.root}/_staging/{change.folder}/rows"
        if not self.files.exists(staged_path):
            raise FileNotFoundError(
                f"{staged_path} was deleted before its rows reached their table"
            )
        return staged_path

    def _is_complete(self, table: Table) -> bool:
        is_replacing = self.files.exists(f"{self._notes(table)}/{_REPLACING}")
        return not is_replacing and self.files.exists(
            f"{self.path(table)}/{_SUCCESS_MARKER}"
        )

    def _mark_complete(self, table: Table) -> None:
        if not self.files.exists(f"{self.path(table)}/{_SUCCESS_MARKER}"):
            self.files.write_text(f"{self.path(table)}/{_SUCCESS_MARKER}")


def get_or_create_lake(spark: SparkSession, root: str | None = None) -> Lake:
    """Return the lake at ``root``, defaulting to a new, empty lake under the shared directory."""
    return Lake(spark, root or new_output_path(spark, "lake"))


def empty_frame(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame with the given schema that the optimizer recognizes as empty."""
    null_columns = (
        F.lit(None).cast(field.dataType).alias(field.name) for field in schema
    )
    return spark.range(0).select(*null_columns).limit(0)


def _create_writer(rows: DataFrame, table: Table) -> DataFrameWriter:
    writer = rows.write.option("maxRecordsPerFile", table.rows_per_file)
    return writer.partitionBy(*table.partition_by)


def _create_overwrite_writer(rows: DataFrame, table: Table) -> DataFrameWriter:
    return (
        _create_writer(rows, table)
        .option("partitionOverwriteMode", "static")
        .mode("overwrite")
    )
