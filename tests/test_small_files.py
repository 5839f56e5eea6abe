"""Tests for tables partitioned by a string column. The edge-case partition values are synthetic."""

from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from dimlake.filesystem import FileSystem
from dimlake.sources.lake import IncompleteTableError
from dimlake.sources.layout import NULL_PARTITION, Table
from tests.support import to_multiset, data_files, frame, settings, stopping_at

PARTITIONED_TABLE = Table(
    "named",
    "id long, year smallint, name string, length double",
    key=("id",),
    partition_by=("year", "name"),
)


def named(spark, num_rows, year=2000):
    name = (F.col("id") % 3).cast("string")
    columns = {
        "year": F.lit(year).cast("smallint"),
        "name": name,
        "length": F.col("id") / 2,
    }
    return spark.range(num_rows).withColumns(columns)


def read_partition_files(lake, table):
    """Map each partition directory to one list of rows per file, ordered by file name."""
    files_by_partition = {}
    for file in sorted(data_files(lake.path(table))):
        partition_dir = file.parent.relative_to(lake.path(table))
        files_by_partition.setdefault(partition_dir, []).append(
            pq.ParquetFile(file).read().to_pylist()
        )
    return files_by_partition


def test_writes_one_file_per_partition_without_checksum_files(spark, lake):
    lake.write(PARTITIONED_TABLE, named(spark, 30))
    assert len(list(Path(lake.path(PARTITIONED_TABLE)).glob("year=*/name=*/*"))) == 3
    assert to_multiset(lake.read(PARTITIONED_TABLE)) == to_multiset(named(spark, 30))
    assert lake.leftovers() == []


def test_partitions_and_files_match_spark_writer(spark, lake):
    names = [
        f"a{''.join(map(chr, range(code, code + 9)))}" for code in range(1, 128, 9)
    ]
    names += [None, "", " ", "..", "007", "%41", "é", "x" * 300, NULL_PARTITION]
    edge_case_rows = [
        (100 + n, n % 2 or None, name, None) for n, name in enumerate(names)
    ]
    df = frame(spark, PARTITIONED_TABLE.columns, edge_case_rows).union(named(spark, 50))
    custom_table, spark_table = (
        replace(PARTITIONED_TABLE, name=name, rows_per_file=7)
        for name in ("ours", "theirs")
    )
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "5"}):
        lake.write(custom_table, df)
    lake.write(spark_table, df, "error")
    assert read_partition_files(lake, custom_table) == read_partition_files(
        lake, spark_table
    )
    assert to_multiset(lake.read(custom_table)) == to_multiset(df)


def test_task_retries_do_not_duplicate_rows(spark, lake, monkeypatch):
    original_save = DataFrameWriter.save
    monkeypatch.setattr(
        DataFrameWriter,
        "save",
        lambda writer: (original_save(writer), original_save(writer)),
    )
    lake.write(PARTITIONED_TABLE, named(spark, 30))
    assert to_multiset(lake.read(PARTITIONED_TABLE)) == to_multiset(named(spark, 30))


def test_partially_overwritten_table_is_unreadable_until_rewritten(spark, lake):
    lake.write(PARTITIONED_TABLE, named(spark, 9, 1999))
    df = named(spark, 3, 2000).union(named(spark, 3, 2001))
    with stopping_at(FileSystem, "move", 2):
        lake.write(PARTITIONED_TABLE, df)
    assert not Path(lake.path(PARTITIONED_TABLE), "_SUCCESS").exists()
    with pytest.raises(IncompleteTableError):
        lake.read(PARTITIONED_TABLE)
    for replacement_df in (df, df.limit(0)):
        lake.write(PARTITIONED_TABLE, replacement_df)
        assert to_multiset(lake.read(PARTITIONED_TABLE)) == to_multiset(replacement_df)
    assert lake.leftovers() == []
