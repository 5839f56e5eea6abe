"""Integration tests that run all maintenance jobs in sequence on one lake, using synthetic feeds."""

from collections import Counter

import pyarrow.parquet as pq
import pytest

from dimlake.cli import main
from dimlake.model.tables import DIM_SONGS, DIMENSIONS, FACT_SONGPLAYS
from dimlake.plans import upkeep
from dimlake.plans.reads import plays_with_reference_counts
from dimlake.plans.refresh import refresh_lake
from dimlake.sources.lake import Lake
from dimlake.streaming.star import LogToLake
from tests.support import (
    NO_BROADCAST,
    to_multiset,
    data_files,
    epoch_ms,
    settings,
    stopping_at,
    values,
    write_lines,
)

ERASED_USER_ID = 7


def make_event(user_id, event_date, title="Tune", page="NextSong", level="free"):
    play_fields = {
        "artist": "Band",
        "song": title,
        "page": page,
        "ts": epoch_ms(event_date),
    }
    return {
        "userId": user_id,
        "firstName": f"Name{user_id}",
        "level": level,
        **play_fields,
    }


def make_song_record(song_id, title, artist_id, year=2000):
    artist_fields = {
        "artist_id": artist_id,
        "artist_name": "Band",
        "artist_location": f"Home{year}",
    }
    return {"song_id": song_id, "title": title, "year": year, **artist_fields}


def test_maintenance_jobs_keep_lake_consistent(spark, lake, tmp_path):
    def write_feed_file(relative_path, *records):
        write_lines(tmp_path / "in" / relative_path, records)

    root = str(tmp_path / "in")
    write_feed_file("song_data/A/A/A/a.json", make_song_record("S1", "Tune", "A1"))
    write_feed_file(
        "log_data/2024/12/a.json",
        make_event(1, "2024-11-30", "Late"),
        make_event(ERASED_USER_ID, "2024-12-01"),
    )
    refresh_lake(spark, root, lake.root)

    write_feed_file(
        "log_data/2025/01/_b.json",
        make_event(2, "2025-01-05", "Late"),
        make_event(2, "2024-12-31"),
    )
    upkeep.ingest_new_files(lake, root)
    write_feed_file(
        "log_data/2025/02/c.json", *[make_event(3, "2025-02-01", "Late")] * 2
    )
    write_feed_file(
        "log_data/2025/02/d.json",
        make_event(1, "2025-02-02", page="Home", level="paid"),
    )
    with stopping_at(Lake, "append_once"):
        upkeep.load_delivery(lake, root, 1)
    assert upkeep.load_delivery(lake, root, 1)

    write_feed_file(
        "song_data/C/A/A/b.json",
        make_song_record("S2", "Late", "A2"),
        make_song_record("S3", "New", "A1", 2020),
    )
    main(["load-catalog", root, lake.root])
    assert upkeep.load_late_catalog(lake, root) == []

    close_account_event = make_event(ERASED_USER_ID, "2025-02-03", page="CloseAccount")
    write_feed_file(
        "log_data/2025/02/e.json",
        make_event(4, "2024-12-02", "Late"),
        close_account_event,
    )
    upkeep.backfill_month(lake, root, 2024, 12)
    main(["merge-users", root, lake.root])
    main(["merge-songs", root, lake.root, "2025-02-03"])
    main(["stream", root, lake.root, "live_users"])
    main(["export-wide", lake.root])
    upkeep.erase_closed_accounts(lake, root)
    upkeep.ingest_new_files(lake, root)

    facts = plays_with_reference_counts(lake)
    expected = [(1, "S2"), (2, "S2"), (2, "S1"), (3, "S2"), (3, "S2"), (4, "S2")]
    assert to_multiset(facts, "user_id", "song_id") == Counter(expected)
    assert set(to_multiset(facts, *facts.columns[-4:])) == {(1, 1, 1, 1)}
    assert len(set(values(lake.read(FACT_SONGPLAYS), "songplay_id"))) == len(expected)
    for file in data_files(lake.root):
        assert all(
            row.get("user_id") != ERASED_USER_ID
            for row in pq.ParquetFile(file).read().to_pylist()
        )

    incremental_dims = [to_multiset(lake.read(table)) for table in DIMENSIONS]
    refresh_lake(spark, root, lake.root)
    assert [to_multiset(lake.read(table)) for table in DIMENSIONS] == incremental_dims


@pytest.fixture
def feeds(spark, lake, tmp_path):
    """Refresh the lake with duplicate, anonymous and unmatched plays, and return the input root."""
    root = tmp_path / "in put"
    plays = [*[make_event(1, "2024-12-01")] * 2, make_event(None, "2024-12-02", None)]
    write_lines(
        root / "song_data/A/A/A/a.json",
        [make_song_record("S1", "Tune", "A1"), {"song_id": "S0"}],
    )
    write_lines(root / "log_data/2024/12/a b+%41.json", plays)
    write_lines(
        root / "log_data/2024/12/_b.json", [make_event(2, "2024-12-03", "Late")]
    )
    refresh_lake(spark, str(root), lake.root)
    return root


def test_stream_skips_already_ingested_files(lake, feeds, monkeypatch):
    parsed_rows = []
    monkeypatch.setattr(
        LogToLake,
        "apply",
        lambda _, df, __: parsed_rows.extend(to_multiset(df, "user_id")),
    )
    write_lines(feeds / "log_data/2025/01/_b.json", [make_event(3, "2025-01-05")])
    upkeep.ingest_new_files(lake, str(feeds))
    assert parsed_rows == [(3,)]


def test_late_songs_are_appended_without_reading_existing_song_files(lake, feeds):
    original_contents = {
        file: file.read_bytes() for file in data_files(lake.path(DIM_SONGS))
    }
    for file in original_contents:
        file.write_text("damaged on purpose, so that reading this file fails")
    redelivered_records = [
        make_song_record("S1", "Tune", "A1"),
        {"song_id": "S0", "year": 0},
    ]
    new_records = [
        make_song_record("S1", None, "A1"),
        *[make_song_record("S2", "New", "A1")] * 2,
        make_song_record(None, "New", None),
    ]
    write_lines(feeds / "song_data/C/A/A/b.json", redelivered_records + new_records)
    upkeep.load_late_catalog(lake, str(feeds))

    for file, content in original_contents.items():
        file.write_bytes(content)
    expected = [("S0", None), ("S1", "Tune"), ("S1", None), ("S2", "New")]
    assert to_multiset(lake.read(DIM_SONGS), "song_id", "title") == Counter(expected)


def test_catalog_load_retry_after_crash_does_not_duplicate_songs(lake, feeds):
    write_lines(feeds / "song_data/C/A/A/b.json", [make_song_record("S2", "New", "A1")])
    with stopping_at(upkeep, "rematch_plays"):
        upkeep.load_late_catalog(lake, str(feeds))
    assert "S2" in values(lake.read(DIM_SONGS), "song_id")

    write_lines(
        feeds / "song_data/C/A/A/c.json", [make_song_record("S3", "Newer", "A1")]
    )
    upkeep.load_late_catalog(lake, str(feeds))
    assert sorted(values(lake.read(DIM_SONGS), "song_id")) == ["S0", "S1", "S2", "S3"]


def test_reference_counts_do_not_materialize_facts(spark, lake, feeds):
    with settings(spark, NO_BROADCAST):
        facts = plays_with_reference_counts(lake)
        counts = to_multiset(facts, "user_id", *facts.columns[-4:])
    assert counts == {(1, 1, 1, 1, 1): 2, (None, 0, 0, 0, 1): 1, (2, 0, 0, 1, 1): 1}
    assert set(lake.read(FACT_SONGPLAYS).inputFiles()) <= set(facts.inputFiles())
