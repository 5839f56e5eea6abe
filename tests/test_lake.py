from collections import Counter
from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from dimlake.filesystem import FileSystem
from dimlake.model.tables import DIM_SONGS
from dimlake.sources import lake as lake_module
from dimlake.sources.buckets import BucketStore
from dimlake.sources.lake import Lake, IncompleteTableError
from dimlake.sources.layout import NULL_PARTITION, Table
from dimlake.workspace import Scratch, materialize, get_shared_dir
from tests.support import (
    NON_DEFAULT_CONF,
    to_multiset,
    data_files,
    frame,
    settings,
    stopping_at,
)

UNPARTITIONED_TABLE = Table("numbers", "id int, part int", key=("id",))
PARTITIONED_TABLE = replace(UNPARTITIONED_TABLE, partition_by=("part",))
OLD_ROWS = [(3, 1), (1, 1), (2, 2), (4, None)]
NEW_ROWS = [(5, 2), (6, 3)]


@pytest.fixture
def numbers(spark):
    return lambda rows: frame(spark, UNPARTITIONED_TABLE.columns, rows)


def failing_while_written(rows):
    return rows.repartition(1).filter(
        F.assert_true(F.rand() < 0.0 * F.col("id"), "full").isNull()
    )


@pytest.mark.parametrize(
    ("mode", "left"), [("overwrite", NEW_ROWS), ("append", OLD_ROWS + NEW_ROWS)]
)
def test_overwrite_and_append_ignore_session_overwrite_mode(
    spark, lake, numbers, mode, left
):
    with settings(spark, NON_DEFAULT_CONF):
        lake.write(PARTITIONED_TABLE, numbers(OLD_ROWS))
        lake.write(PARTITIONED_TABLE, numbers(NEW_ROWS), mode)
    assert to_multiset(lake.read(PARTITIONED_TABLE)) == Counter(left)


def test_ignore_and_error_modes_leave_existing_files_unchanged(lake, numbers):
    lake.write(PARTITIONED_TABLE, numbers(OLD_ROWS), "ignore")
    files_before = data_files(lake.root)
    lake.write(PARTITIONED_TABLE, numbers(NEW_ROWS), "ignore")
    with pytest.raises(AnalysisException):
        lake.write(PARTITIONED_TABLE, numbers(NEW_ROWS), "error")
    assert data_files(lake.root) == files_before
    assert to_multiset(lake.read(PARTITIONED_TABLE)) == Counter(OLD_ROWS)


@pytest.mark.parametrize(
    ("table", "files", "expected"),
    [
        (UNPARTITIONED_TABLE, None, 1),
        (UNPARTITIONED_TABLE, 3, 3),
        (replace(UNPARTITIONED_TABLE, rows_per_file=400), None, 3),
        (PARTITIONED_TABLE, None, 2),
    ],
)
def test_write_controls_file_count_and_sorts_by_key(
    lake, numbers, table, files, expected
):
    lake.write(
        table, numbers([(n * 7 % 1000, n % 2) for n in range(1000)]), files=files
    )
    ids_per_file = [
        pq.ParquetFile(file).read()["id"].to_pylist() for file in data_files(lake.root)
    ]
    assert len(ids_per_file) == expected
    assert all(ids == sorted(ids) for ids in ids_per_file)


def test_large_partition_is_written_by_multiple_tasks(spark, lake):
    df = spark.range(0, 200_000, 1, 16).select(
        F.hash("id").alias("id"), F.lit(1).alias("part")
    )
    with settings(spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "256k"}):
        lake.write(PARTITIONED_TABLE, df)
    assert len(lake.data_files(PARTITIONED_TABLE, "part=1")) > 3


def test_arbitrary_strings_round_trip_as_partition_values(spark, lake):
    names = [
        None,
        "",
        "007",
        "1e3",
        "a/b",
        "50%",
        "%41",
        "a=b:c",
        "..",
        "_x",
        "Тише 🌙",
    ]
    names += ["t\t", "*", "я" * 300, "/" * 90, NULL_PARTITION, "a\0b", "x._COPYING_"]
    songs = [
        (f"S{n}", "Tune", "A", name, n % 3 or None, 1.5) for n, name in enumerate(names)
    ]
    lake.write(DIM_SONGS, frame(spark, DIM_SONGS.columns, songs))
    assert to_multiset(lake.read(DIM_SONGS)) == Counter(songs)
    assert lake.read(DIM_SONGS).schema == DIM_SONGS.schema


def test_partition_paths_are_ascii_when_filesystem_lacks_unicode_support(
    spark, lake, monkeypatch
):
    monkeypatch.setattr(FileSystem, "allows_unicode_names", lambda self: False)
    songs = [
        ("S1", "Tune", "A", "Тише", 2001, 1.5),
        ("S2", "Tune", "B", "Echo", 2001, 1.5),
    ]
    lake.write(DIM_SONGS, frame(spark, DIM_SONGS.columns, songs))
    assert all(partition.isascii() for partition in lake.partitions(DIM_SONGS))
    assert to_multiset(lake.read(DIM_SONGS)) == Counter(songs)


def test_incomplete_table_rejects_reads_and_appends(lake, numbers):
    lake.write(PARTITIONED_TABLE, numbers(OLD_ROWS))
    with pytest.raises(Exception, match="full"):
        lake.write(
            PARTITIONED_TABLE, failing_while_written(numbers(NEW_ROWS)), arranged=True
        )
    with pytest.raises(IncompleteTableError):
        lake.read(PARTITIONED_TABLE)
    with pytest.raises(IncompleteTableError):
        lake.append_once(PARTITIONED_TABLE, numbers(NEW_ROWS), "load")
    lake.write(PARTITIONED_TABLE, numbers(NEW_ROWS))
    assert to_multiset(lake.read(PARTITIONED_TABLE)) == Counter(NEW_ROWS)


def test_table_is_marked_incomplete_before_overwrite_deletes_files(lake, numbers):
    lake.write(PARTITIONED_TABLE, numbers(OLD_ROWS))
    with stopping_at(DataFrameWriter, "parquet"):
        lake.write(PARTITIONED_TABLE, numbers(NEW_ROWS))
    with pytest.raises(IncompleteTableError):
        lake.read_partitions(PARTITIONED_TABLE, ["part=1"])


def test_append_does_not_commit_task_output_from_killed_run(lake, numbers):
    lake.write(UNPARTITIONED_TABLE, numbers(OLD_ROWS))
    numbers(NEW_ROWS).write.parquet(
        f"{lake.path(UNPARTITIONED_TABLE)}/_temporary/0/task_1_0001_m_000000"
    )
    lake.write(UNPARTITIONED_TABLE, numbers(NEW_ROWS), "append")
    assert to_multiset(lake.read(UNPARTITIONED_TABLE)) == Counter(OLD_ROWS + NEW_ROWS)


def test_append_is_not_committed_when_staged_data_is_missing(lake, numbers, tmp_path):
    def move_staging_dir(staged):
        Path(lake.leftovers()[0]).rename(tmp_path / "elsewhere")

    with pytest.raises(FileNotFoundError):
        lake.append_once(
            PARTITIONED_TABLE, numbers(NEW_ROWS), "load", on_staged=move_staging_dir
        )
    lake.append_once(PARTITIONED_TABLE, numbers(NEW_ROWS), "load")
    assert to_multiset(lake.read(PARTITIONED_TABLE)) == Counter(NEW_ROWS)


@pytest.mark.parametrize("move", [1, 2, 3, 4])
def test_append_is_atomic_at_every_failure_point(lake, numbers, move):
    lake.write(PARTITIONED_TABLE, numbers(OLD_ROWS))
    with stopping_at(FileSystem, "move", move):
        lake.append_once(PARTITIONED_TABLE, numbers(NEW_ROWS), "load")
    assert to_multiset(lake.read(PARTITIONED_TABLE)) == Counter(
        OLD_ROWS if move == 1 else OLD_ROWS + NEW_ROWS
    )

    for _ in range(2):
        lake.append_once(PARTITIONED_TABLE, numbers(NEW_ROWS), "load")
        assert to_multiset(
            lake.spark.read.parquet(lake.path(PARTITIONED_TABLE))
        ) == Counter(OLD_ROWS + NEW_ROWS)


def test_replace_partitions_can_empty_a_partition_and_preserves_others(lake, numbers):
    lake.write(PARTITIONED_TABLE, numbers(OLD_ROWS))
    null_partition_files = data_files(
        f"{lake.path(PARTITIONED_TABLE)}/part={NULL_PARTITION}"
    )
    lake.replace_partitions(PARTITIONED_TABLE, ["part=1", "part=2"], numbers(NEW_ROWS))
    assert to_multiset(lake.read(PARTITIONED_TABLE)) == Counter([(4, None), *NEW_ROWS])
    lake.replace_partitions(PARTITIONED_TABLE, ["part=2"], numbers([]))
    assert to_multiset(lake.read(PARTITIONED_TABLE)) == Counter([(4, None), (6, 3)])
    assert (
        null_partition_files
        and null_partition_files.items() <= data_files(lake.root).items()
    )
    assert not lake.leftovers()


@pytest.mark.parametrize(
    "table", [UNPARTITIONED_TABLE, PARTITIONED_TABLE], ids=["flat", "partitioned"]
)
def test_replace_partitions_loses_no_data_when_overwrite_fails(lake, numbers, table):
    lake.write(table, numbers(OLD_ROWS))
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            lake_module, "arrange", lambda rows, *_, **__: failing_while_written(rows)
        )
        with pytest.raises(Exception, match="full"):
            lake.replace_partitions(
                table, lake.partitions(table), lake.read(table).filter("id > 2")
            )

    expected = Counter([(3, 1), (4, None)])
    assert to_multiset(lake.read(table)) == expected
    assert not lake.leftovers()
    lake.recover(table)
    assert len(lake.leftovers()) == 1
    assert to_multiset(lake.spark.read.parquet(lake.path(table))) == expected


def test_pending_change_is_not_replayed_after_overwrite(lake, numbers):
    with stopping_at(FileSystem, "move", 2):
        lake.append_once(PARTITIONED_TABLE, numbers(OLD_ROWS), "load")
    lake.write(PARTITIONED_TABLE, numbers(NEW_ROWS))
    lake.recover(PARTITIONED_TABLE)
    assert to_multiset(lake.read(PARTITIONED_TABLE)) == Counter(NEW_ROWS)


def test_failed_merge_preserves_existing_data(lake, numbers):
    store = BucketStore(lake, UNPARTITIONED_TABLE)
    store.merge(numbers(OLD_ROWS), lambda rows: rows.distinct())
    with pytest.raises(Exception, match="full"):
        store.merge(numbers(NEW_ROWS), failing_while_written)
    with stopping_at(FileSystem, "write_text"):
        store.merge(numbers(NEW_ROWS), lambda rows: rows.distinct())
    assert to_multiset(store.read()) == Counter(OLD_ROWS)
    store.merge(numbers(OLD_ROWS + NEW_ROWS), lambda rows: rows.distinct())
    assert to_multiset(store.read()) == Counter(OLD_ROWS + NEW_ROWS)


def test_merge_rewrites_only_affected_buckets_and_removes_stale_files(
    lake, numbers, either_join
):
    rows = [(n, 0) for n in range(40)]
    BucketStore(lake, UNPARTITIONED_TABLE, n_buckets=4).merge(
        numbers(rows), lambda rows: rows.distinct()
    )
    files_before = data_files(lake.root)
    BucketStore(lake, UNPARTITIONED_TABLE, n_buckets=9).merge(
        numbers(rows[:1]), lambda rows: rows.distinct()
    )
    files_after = data_files(lake.root)
    assert (
        len(files_before),
        len(files_after),
        len(files_before.items() & files_after.items()),
    ) == (4, 4, 3)
    assert to_multiset(BucketStore(lake, UNPARTITIONED_TABLE).read()) == Counter(rows)


def test_table_rejects_other_writers_during_refresh(spark, lake, numbers):
    with lake.refreshing([UNPARTITIONED_TABLE]):
        lake.write(UNPARTITIONED_TABLE, numbers(OLD_ROWS))
        assert lake.read(UNPARTITIONED_TABLE).count() == len(OLD_ROWS)
        with pytest.raises(IncompleteTableError):
            Lake(spark, lake.root).append_once(
                UNPARTITIONED_TABLE, numbers(NEW_ROWS), "load"
            )
    assert to_multiset(Lake(spark, lake.root).read(UNPARTITIONED_TABLE)) == Counter(
        OLD_ROWS
    )


def test_intermediate_results_use_shared_dir_and_scratch_is_cleaned_up(spark):
    shared_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    materialized_df = materialize(spark.range(3))
    with Scratch(spark) as scratch:
        files = [
            Path(uri.removeprefix("file:"))
            for uri in scratch.materialize(materialized_df).inputFiles()
        ]
        assert files and all(
            file.exists() and file.is_relative_to(shared_dir) for file in files
        )
    assert not any(file.exists() for file in files)
    assert materialized_df.count() == 3


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(conf={}, sparkContext=context))


def test_append_commits_new_partition_with_single_move(
    spark, lake, numbers, monkeypatch
):
    table = replace(PARTITIONED_TABLE, rows_per_file=1)
    appended_rows = [(5, 2), (6, 3), (7, 3), (8, 3)]
    lake.write(table, numbers(OLD_ROWS))
    original_move, targets = FileSystem.move, []

    def spy_move(self, source, target):
        targets.append(target)
        original_move(self, source, target)

    monkeypatch.setattr(FileSystem, "move", spy_move)
    lake.write(table, numbers(appended_rows), "append")
    assert [target for target in targets if "part=3" in target] == [
        f"{lake.path(table)}/part=3"
    ]
    assert to_multiset(lake.read(table)) == Counter(OLD_ROWS + appended_rows)
