from collections import Counter

import pytest
from pyspark.sql import functions as F

from dimlake.model.tables import DIM_SONGS
from dimlake.plans.fact_store import FactStore
from dimlake.plans.refresh import refresh_lake
from dimlake.sources import layout
from dimlake.sources.layout import Table, arrange
from tests.support import (
    NO_BROADCAST,
    to_multiset,
    data_files,
    settings,
    stopping_at,
    write_lines,
)

PARTITIONED_TABLE = Table(
    "named", "id long, name string", key=("id",), partition_by=("name",)
)


def test_partition_dirs_per_task_stay_bounded_for_large_table(spark, either_join):
    df = spark.range(40_000).withColumn("name", (F.col("id") % 20_000).cast("string"))
    rows_per_file = to_multiset(
        arrange(df, PARTITIONED_TABLE), F.spark_partition_id(), "name"
    )
    assert len(rows_per_file) == 20_000
    assert max(Counter(task for task, _ in rows_per_file).values()) < 700


def test_only_large_partitions_are_split_across_tasks(spark, monkeypatch):
    monkeypatch.setattr(layout, "_ROWS_PER_TASK", 1000)
    partition_col = F.when(F.col("id") < 100, (F.col("id") % 10).cast("string"))
    df = spark.range(20_000).withColumn("name", partition_col)
    rows_per_file = to_multiset(
        arrange(df, PARTITIONED_TABLE), F.spark_partition_id(), "name"
    )
    assert rows_per_file.total() == 20_000
    assert max(rows_per_file.values()) < 5000
    assert sum(name is not None for _, name in rows_per_file) == 10


@pytest.fixture
def many_artists(tmp_path):
    """Create an input directory with one play and one song for each of 64 artists."""
    root = tmp_path / "input"
    songs = [
        {"song_id": f"S{n}", "artist_name": f"Band {n}", "year": 2000}
        for n in range(64)
    ]
    write_lines(root / "song_data/A/A/A/songs.json", songs)
    write_lines(
        root / "log_data/2024/11/log.json", [{"page": "NextSong", "ts": 1730500000000}]
    )
    return str(root)


def count_song_files_per_task(lake):
    """Count the song dimension files written by each task."""
    return Counter(file.name.split("-")[1] for file in data_files(lake.path(DIM_SONGS)))


def test_resumed_refresh_distributes_song_writes_across_tasks(
    spark, lake, many_artists
):
    with settings(spark, NO_BROADCAST):
        with stopping_at(FactStore, "overwrite"):
            refresh_lake(spark, many_artists, lake.root)
        refresh_lake(spark, many_artists, lake.root)
    assert count_song_files_per_task(lake).total() == lake.read(DIM_SONGS).count() == 64
    assert max(count_song_files_per_task(lake).values()) < 20


def test_refresh_scales_task_count_with_artist_count(
    spark, lake, many_artists, monkeypatch
):
    monkeypatch.setattr(layout, "_FOLDERS_PER_TASK", 2)
    refresh_lake(spark, many_artists, lake.root)
    assert count_song_files_per_task(lake).total() == 64
    assert len(count_song_files_per_task(lake)) > 16


def test_refresh_writes_one_file_per_song_partition_without_sidecars(
    spark, lake, many_artists
):
    refresh_lake(spark, many_artists, lake.root)
    files = data_files(lake.path(DIM_SONGS))
    assert len(files) == 64
    assert all(list(file.parent.iterdir()) == [file] for file in files)
