"""Table definitions, and how rows are distributed across output files."""

import logging
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from dimlake.operators.selection import union_all
from dimlake.operators.sizing import fits_broadcast
from dimlake.workspace import get_shuffle_partitions

logger = logging.getLogger(__name__)

ROWS_PER_FILE = 20_000_000

# Target workload per write task for tables partitioned by a string column.
_FOLDERS_PER_TASK = 500
_ROWS_PER_TASK = 2_000_000

# The directory name Spark uses for a null partition value.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_MAX_DIR_NAME_LENGTH = 255


@dataclass(frozen=True)
class Table:
    """A table's schema and storage layout. Use ``dataclasses.replace`` to override the layout.

    Attributes:
        name: The table's directory name in the lake.
        columns: The declared schema as DDL, in the column order returned on read.
        key: The columns that rows are sorted by within each file.
        partition_by: The partition columns, stored as ``column=value`` directories.
        rows_per_file: The maximum number of rows per file.
    """

    name: str
    columns: str
    key: tuple[str, ...]
    partition_by: tuple[str, ...] = ()
    rows_per_file: int = ROWS_PER_FILE

    @cached_property
    def schema(self) -> StructType:
        return StructType.fromDDL(self.columns)

    @property
    def names(self) -> list[str]:
        return self.schema.names

    @property
    def text_partitions(self) -> list[str]:
        """The string-typed partition columns."""
        schema = self.schema
        return [
            name
            for name in self.partition_by
            if schema[name].dataType.typeName() == "string"
        ]

    @property
    def has_many_partitions(self) -> bool:
        """Whether any partition column is a string or date, implying high cardinality."""
        partition_types = {
            self.schema[name].dataType.typeName() for name in self.partition_by
        }
        return bool(partition_types & {"string", "date"})

    def extended(self, columns: str) -> "Table":
        """Return a copy of this definition with extra columns, given as DDL."""
        return replace(self, columns=f"{self.columns}, {columns}")

    def partition_folder(self) -> Column:
        """Each row's partition as its folder, such as "year=2024/month=12"."""
        if self.text_partitions:
            raise ValueError(
                f"{self.name} is partitioned by text, which folder names escape"
            )
        segments = (
            F.concat(
                F.lit(f"{name}="),
                F.coalesce(F.col(name).cast("string"), F.lit(NULL_PARTITION)),
            )
            for name in self.partition_by
        )
        return F.concat_ws("/", *segments)

    def partition_sizes(self, rows: DataFrame) -> dict[str, int]:
        """Return the row count for each partition path in ``rows``."""
        counts_df = rows.groupBy(*self.partition_by).count().filter(F.col("count") > 0)
        return dict(
            sorted(counts_df.select(self.partition_folder(), "count").collect())
        )

    def partitions_of(self, rows: DataFrame) -> list[str]:
        """Return the distinct partition paths in ``rows``."""
        return list(self.partition_sizes(rows))


def arrange(
    rows: DataFrame,
    table: Table,
    *,
    files: int | None = None,
    order: Sequence[str] = (),
) -> DataFrame:
    """Repartition and sort rows so that a write produces few files, each sorted by key.

    By default, each partition gets one file, and is split by size if it is too large for one task.
    An unpartitioned table triggers a count, and gets one file per ``table.rows_per_file`` rows.

    Args:
        files: Range-partition the table into this many write tasks instead.
        order: Sort by these columns instead of the table's key.
    """
    sort_columns = [*table.partition_by, *(order or table.key)]
    if files is None and not table.partition_by:
        files = max(1, math.ceil(rows.count() / table.rows_per_file))

    if files is not None:
        repartitioned_df = rows.repartitionByRange(files, *sort_columns)
    elif table.text_partitions:
        repartitioned_df = _balance_write_tasks(rows, table)
    elif table.has_many_partitions and fits_broadcast(rows):
        # The data would fit in one task, but per-file overhead dominates with this many partitions.
        repartitioned_df = rows.repartition(
            get_shuffle_partitions(rows.sparkSession), *table.partition_by
        )
    else:
        repartitioned_df = rows.hint("rebalance", *table.partition_by)
    return repartitioned_df.sortWithinPartitions(*sort_columns)


def arrange_by_file_counts(
    rows: DataFrame, table: Table, files: Mapping[str, int]
) -> DataFrame:
    """Like :func:`arrange`, but with a file count for each partition path, defaulting to one."""
    partition_path = table.partition_folder()
    multi_file_counts = {
        partition: count for partition, count in files.items() if count > 1
    }
    single_file_df = rows.filter(~partition_path.isin(list(multi_file_counts)))
    dfs = [
        single_file_df.repartition(
            get_shuffle_partitions(rows.sparkSession), partition_path
        )
    ]
    for partition, count in multi_file_counts.items():
        dfs.append(
            rows.filter(partition_path == partition).repartitionByRange(
                count, *table.key
            )
        )
    return union_all(dfs).sortWithinPartitions(*table.partition_by, *table.key)


def original_value_column(name: str) -> str:
    """Return the name of the data column that preserves a hashed partition's original value."""
    return f"{name}_exact"


def sanitize_partition_values(
    rows: DataFrame, table: Table, allow_unicode: bool
) -> DataFrame:
    """Hash partition values that are invalid in directory names, keeping originals in a column.

    Otherwise, one overlong name fails the whole write, and Spark's reserved names lose their value
    or their rows on read. The extra column is only added if there are invalid values.
    """
    for name in table.text_partitions:
        value = F.col(name)
        n_escapes = F.regexp_count(value, F.lit(r"[\p{Punct}\p{Cntrl}]"))
        is_invalid = (
            (
                len(name) + 1 + F.octet_length(value) + 2 * n_escapes
                > _MAX_DIR_NAME_LENGTH
            )
            | value.isin("", NULL_PARTITION)
            | value.contains("\0")
            | value.endswith("._COPYING_")
        )
        if not allow_unicode:
            is_invalid |= F.octet_length(value) > F.length(value)
        n_invalid, example = (
            rows.filter(is_invalid).agg(F.count("*"), F.min(name)).first()
        )
        if n_invalid:
            logger.warning(
                "%d rows of %s are filed under a digest, because their %s cannot name a folder "
                "here; other readers find it in %s. An example: %.80r",
                *(n_invalid, table.name, name, original_value_column(name), example),
            )
            rows = rows.withColumns(
                {
                    name: F.when(is_invalid, F.sha2(value, 256)).otherwise(value),
                    original_value_column(name): F.when(is_invalid, value),
                }
            )
    return rows


def _balance_write_tasks(rows: DataFrame, table: Table) -> DataFrame:
    """Bound the table partitions and rows per write task, salting only oversized partitions.

    Opening a file costs far more than writing its few rows, so byte size is a poor cost estimate.
    """
    partition_hash = F.xxhash64(*table.partition_by)
    count = F.col("count")
    counts_df = rows.groupBy(partition_hash.alias("folder")).count()
    skew_entry = F.when(
        count > _ROWS_PER_TASK, F.struct("folder", F.ceil(count / _ROWS_PER_TASK))
    )
    n_partitions, n_rows, skewed = counts_df.agg(
        F.count("*"), F.sum(count), F.collect_list(skew_entry)
    ).first()
    min_tasks = math.ceil(
        max(n_partitions / _FOLDERS_PER_TASK, (n_rows or 0) / _ROWS_PER_TASK)
    )
    n_tasks = max(get_shuffle_partitions(rows.sparkSession), min_tasks)
    if not skewed:
        return rows.repartition(n_tasks, *table.partition_by)
    salt_counts = F.create_map(
        *(F.lit(value).cast("long") for entry in skewed for value in entry)
    )
    salt = F.pmod(
        F.xxhash64(*rows.columns), F.try_element_at(salt_counts, partition_hash)
    )
    return rows.repartition(n_tasks, *table.partition_by, salt)
