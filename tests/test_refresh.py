from collections import Counter
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from dimlake.model.tables import (
    DIM_ARTISTS,
    DIM_SONGS,
    DIM_TIME,
    DIM_USERS,
    FACT_SONGPLAYS,
    REPAIRABLE_FACTS,
    USERS_WITH_LAST_SEEN,
    STAR_TABLES,
)
from dimlake.plans import reads
from dimlake.plans.fact_store import FactStore
from dimlake.plans.refresh import load_log_feed, load_song_feed, refresh_lake
from dimlake.quality.inventory import lake_summary
from dimlake.sources.lake import Lake, IncompleteTableError
from tests.sample_feeds import write_feeds
from tests.support import (
    NON_DEFAULT_CONF,
    at,
    to_multiset,
    data_files,
    settings,
    stopping_at,
    write_lines,
)


@pytest.fixture(scope="module")
def built(spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("refresh")
    feeds = write_feeds(base_dir / "in")
    lake = Lake(spark, str(base_dir / "lake"))
    return SimpleNamespace(
        feeds=feeds, lake=lake, report=refresh_lake(spark, feeds, lake.root)
    )


def read_star_tables(lake):
    return {
        table.name: to_multiset(lake.read(table).drop("songplay_id"))
        for table in STAR_TABLES
    }


def test_dim_songs_merges_unknown_years_and_keeps_conflicting_records(built):
    assert to_multiset(
        built.lake.read(DIM_SONGS), "song_id", "title", "year", "duration"
    ) == Counter(
        [
            ("S1", "Blue Hour", 2001, 200.5),
            ("S2", "Late", 2010, 180),
            ("S3", "Twin", None, 90),
            ("S4", "Take One", 2010, None),
            ("S4", "Take Two", None, None),
        ]
    )


def test_dim_artists_uses_attributes_from_latest_record(built):
    locations = to_multiset(built.lake.read(DIM_ARTISTS), "artist_id", "location")
    assert locations == Counter([("A1", "Bergen"), ("A2", None), ("A3", None)])


def test_dim_users_keeps_all_profiles_tied_at_latest_timestamp(built):
    levels = to_multiset(built.lake.read(DIM_USERS), "user_id", "level")
    assert levels == Counter([(1, "paid"), (2, "free"), (2, "paid"), (4, "free")])


def test_dim_time_has_one_row_per_play_timestamp(built):
    assert to_multiset(built.lake.read(DIM_TIME)) == Counter(
        [
            (at("2018-12-31"), 0, 31, 2, 1, 12, 2018),
            (at("2019-01-06"), 0, 6, 1, 1, 1, 2019),
            (at("2019-01-06", 1), 0, 6, 1, 1, 1, 2019),
        ]
    )


def test_facts_keep_unmatched_anonymous_and_multi_match_plays(built):
    assert to_multiset(
        built.lake.read(FACT_SONGPLAYS), "user_id", "level", "song_id", "artist_id"
    ) == {
        (1, "free", "S1", "A1"): 1,
        (2, "free", "S3", "A2"): 2,
        (2, "paid", None, None): 1,
        (None, "free", None, None): 1,
    }


def test_quality_issues_are_reported_without_failing_the_job(built):
    checks = built.report.key_checks
    assert checks.keys() == {table.name for table in STAR_TABLES}
    duplicates = {
        name: check.example for name, check in checks.items() if check.n_duplicate_keys
    }
    assert duplicates == {"dim_songs": ("S4", 2), "dim_users": (2, 2)}
    assert built.report.matched_play.song_id in ("S1", "S3")


def test_lake_summary_reports_table_statistics(built):
    assert set(to_multiset(lake_summary(built.lake))) == {
        ("dim_songs", 5, 4, 1, 4, None),
        ("dim_artists", 3, 3, 0, 0, None),
        ("dim_users", 4, 3, 1, 0, None),
        ("dim_time", 3, 3, 0, 2, None),
        ("fact_songplays", 5, 5, 0, 2, 3),
    }


@pytest.mark.parametrize(
    "table",
    [DIM_SONGS, DIM_ARTISTS, USERS_WITH_LAST_SEEN, DIM_TIME, REPAIRABLE_FACTS],
    ids=lambda t: t.name,
)
def test_each_partition_has_one_file_sorted_by_key(built, table):
    files = data_files(built.lake.path(table))
    assert len(files) == len(built.lake.partitions(table))
    for file in files:
        arrow_table = pq.ParquetFile(file).read()
        assert arrow_table.column_names == [
            n for n in table.names if n not in table.partition_by
        ]
        assert arrow_table[table.key[0]].to_pylist() == sorted(
            arrow_table[table.key[0]].to_pylist()
        )


def test_joining_stored_tables_does_not_fan_out(built):
    plays = reads.with_current_level(built.lake, reads.plays_with_calendar(built.lake))
    assert to_multiset(plays, "user_id", "weekday", "n_user_rows", "current_level") == {
        (1, 2, 1, "paid"): 1,
        (2, 1, 2, "free"): 3,
        (None, 1, 0, None): 1,
    }
    songs = to_multiset(
        reads.songs_with_artists(built.lake), "song_id", "current_artist_name"
    )
    assert (songs.total(), songs[None, "Solo"]) == (6, 1)


def test_separate_feed_loads_match_full_refresh_with_non_default_conf(
    spark, built, lake
):
    with settings(spark, NON_DEFAULT_CONF):
        _, catalog = load_song_feed(spark, built.feeds, lake.root)
        load_log_feed(spark, built.feeds, lake.root, catalog)
    assert read_star_tables(lake) == read_star_tables(built.lake)


def test_rerun_after_crash_leaves_no_stale_data(spark, built, lake, tmp_path):
    refresh_lake(spark, built.feeds, lake.root)
    reduced_feeds = write_feeds(tmp_path / "in", december=False)
    expected_lake = Lake(spark, f"{tmp_path}/fresh")
    with stopping_at(FactStore, "overwrite"):
        refresh_lake(spark, reduced_feeds, lake.root)
    for table in STAR_TABLES:
        with pytest.raises(IncompleteTableError):
            lake.read(table)
    refresh_lake(spark, reduced_feeds, lake.root)
    refresh_lake(spark, reduced_feeds, expected_lake.root)
    assert read_star_tables(lake) == read_star_tables(expected_lake)
    assert (
        lake.partitions(FACT_SONGPLAYS)
        == lake.partitions(DIM_TIME)
        == ["year=2019/month=1"]
    )


def test_refresh_honors_repeatable_ids_and_keep_blanks(spark, built, lake):
    refresh_lake(spark, built.feeds, lake.root, repeatable_ids=True, keep_blanks=True)
    plays = sorted(to_multiset(lake.read(FACT_SONGPLAYS), "songplay_id", "song_id"))
    assert plays == [(1, "S1"), (2, "S3"), (3, "S3"), (4, None), (5, None)]
    assert ("", "No Id") in to_multiset(lake.read(DIM_SONGS), "song_id", "title")


def test_feeds_without_valid_records_produce_empty_tables(spark, lake, tmp_path):
    write_lines(tmp_path / "song_data/A/B/C/songs.json", ["{}"])
    write_lines(tmp_path / "log_data/2019/01/events.json", ["{}"])
    assert refresh_lake(spark, str(tmp_path), lake.root).matched_play is None
    assert to_multiset(lake_summary(lake), "n_rows", "n_partitions") == {(0, 0): 5}
