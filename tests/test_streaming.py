"""Test streaming jobs on a few micro-batches, crashing once after a write to force a batch replay."""

import os
from collections import Counter
from datetime import date

import pytest

from dimlake.model.tables import DIM_TIME
from dimlake.sources.feeds import LOG_FEED
from dimlake.streaming.attribution import AdvertUpgrades
from dimlake.streaming.dedupe import TOO_LATE_PLAYS, DedupePlays
from dimlake.streaming.sources import stream_log_files
from dimlake.streaming.spells import LISTENING_SPELLS, ListeningSpells
from dimlake.streaming.star import LiveUsers, LogToLake
from dimlake.streaming.tallies import DailyTopSongs, HourlyPlays
from tests.support import (
    SimulatedCrash,
    at,
    to_multiset,
    data_files,
    epoch_ms,
    play,
    song,
    staged_catalog,
    staged_schema,
    staged_events,
    values,
    write_lines,
)

# Midnight on a Monday, so the preceding second falls in a different hour, day and week.
MIDNIGHT = "2024-12-30"
WEEK = 7 * 86_400


def t(seconds):
    return at(MIDNIGHT, seconds)


@pytest.fixture
def replay(spark, tmp_path):
    """Provide a runner that streams staged events to a job batch by batch and returns its output."""
    landing_dir = str(tmp_path / "landing")

    def run_batches(job, *batches):
        original_apply = job.apply

        def apply_then_crash(df, batch):
            original_apply(df, batch)
            raise SimulatedCrash("stopped on purpose")

        for batch_index, batch in enumerate(batches):
            staged_events(spark, batch).write.mode("append").parquet(landing_dir)
            events = spark.readStream.schema(staged_schema(LOG_FEED)).parquet(
                landing_dir
            )
            if batch_index == 1:
                job.apply = apply_then_crash
                with pytest.raises(Exception, match="stopped on purpose"):
                    job.catch_up(events)
                job.apply = original_apply
            job.catch_up(events)
        return job.read()

    return run_batches


def test_log_to_lake_writes_plays_and_dim_time_rows_exactly_once(spark, lake, replay):
    job = LogToLake(lake, staged_catalog(spark, [song()]))
    facts = replay(
        job, [play(t(0))] * 2, [play(t(0)), play("2020-02-02", song="Other")], []
    )
    assert to_multiset(facts, "year", "song_id") == {(2024, "S1"): 3, (2020, None): 1}
    assert len(set(values(facts, "songplay_id"))) == 4
    assert sorted(values(lake.read(DIM_TIME), "start_time")) == [at("2020-02-02"), t(0)]


def test_file_with_old_modification_time_is_ingested(spark, lake, tmp_path):
    job = HourlyPlays(lake)
    event = {"page": "NextSong", "ts": epoch_ms(MIDNIGHT)}
    for name, delay_days in (("a.json", 60), ("b.json", 0), ("c.json.tmp", 0)):
        file = tmp_path / "log_data/2024/12" / name
        write_lines(file, [event, "{}"])
        os.utime(file, (0, event["ts"] / 1000 + delay_days * 86_400))
        job.catch_up(stream_log_files(spark, str(tmp_path)))
    assert to_multiset(job.read(), "n_plays", "n_late") == {(2, 1): 1}


def test_batches_from_new_checkpoint_are_not_treated_as_replays(spark, lake, tmp_path):
    job = HourlyPlays(lake)
    event = {"page": "NextSong", "ts": epoch_ms(MIDNIGHT)}
    for root in (tmp_path / "first", tmp_path / "second"):
        write_lines(root / "log_data/2024/12/events.json", [event])
        job.catch_up(stream_log_files(spark, str(root)))
        os.rename(f"{lake.root}/_streams", root / "retired")
    assert values(job.read(), "n_plays") == [2]


def test_live_users_updates_by_event_time_not_arrival_order(lake, replay):
    users = replay(
        LiveUsers(lake),
        [play(t(5), user_id, level="paid") for user_id in (1, 2, 3)],
        [play(t(3 + user_id), user_id, level="free") for user_id in (1, 2, 3)],
    )
    assert to_multiset(users, "user_id", "level", "last_seen") == Counter(
        [(1, "paid", t(5)), (2, "paid", t(5)), (2, "free", t(5)), (3, "free", t(6))]
    )


def test_late_plays_update_hourly_counts_without_double_counting_listeners(
    lake, replay
):
    hourly_counts = replay(
        HourlyPlays(lake),
        [play(t(0)), play(t(-1), level="paid")],
        [play(t(1), landed_at=t(86_401)), play(t(0), None, landed_at=t(86_400.5))],
        [play(t(3599), 2, landed_at=t(50 * WEEK))],
    )
    assert to_multiset(hourly_counts) == Counter(
        [(t(0), None, 4, 2, 2), (t(-3600), "paid", 1, 1, 0)]
    )


def test_daily_top_songs_retains_counts_outside_top_n(spark, lake, replay):
    catalog = staged_catalog(spark, [song("S1"), song("S2", title="Other")])
    s1_play = play(t(0))
    s2_play = play(t(0), song="Other")
    top_songs = replay(
        DailyTopSongs(lake, catalog, size=1),
        [s1_play, s1_play, s2_play],
        [s2_play],
        [s2_play],
    )
    assert to_multiset(top_songs) == {(date(2024, 12, 30), 1, "S2", 3): 1}


def test_dedupe_removes_duplicates_and_quarantines_only_too_late_plays(lake, replay):
    future_ts = t(100 * WEEK)
    plays = replay(
        DedupePlays(lake),
        [play(t(0), None)] * 2 + [play(future_ts, landed_at=t(0))],
        [play(t(-1), landed_at=t(WEEK - 1)), play(t(0), None, landed_at=t(WEEK))],
        [play(t(2), landed_at=t(WEEK + 2.5)), play(future_ts, landed_at=t(50 * WEEK))],
    )
    assert sorted(values(plays, "ts")) == [t(-1), t(0), future_ts]
    assert values(lake.read(TOO_LATE_PLAYS), "ts") == [t(2)]


def test_late_play_merges_sessions_across_week_boundary(lake, replay):
    sessions = replay(
        ListeningSpells(lake),
        [play(t(-1800)), play(t(1800)), play(t(3601)), play(t(0), 2), play(t(0), None)],
        [play(t(0))] * 2,
        [play(t(1))],
    )
    assert to_multiset(sessions) == Counter(
        [(1, t(-1800), t(1800), 5), (1, t(3601), t(3601), 1), (2, t(0), t(0), 1)]
    )


def test_mid_session_play_updates_multi_week_session_without_rewriting_other_partitions(
    lake, replay
):
    job = ListeningSpells(lake)
    play_offsets = range(0, 3 * WEEK, 1800)
    replay(job, [*(play(t(offset)) for offset in play_offsets), play(t(-5 * WEEK))])
    unrelated_files = data_files(f"{lake.path(LISTENING_SPELLS)}/first_day=2024-11-25")
    sessions = replay(job, [play(t(1.5 * WEEK))])
    assert sorted(values(sessions, "n_plays")) == [1, len(play_offsets) + 1]
    assert unrelated_files and unrelated_files.items() <= data_files(lake.root).items()


def test_upgrade_attribution_counts_adverts_regardless_of_arrival_order(lake, replay):
    def make_adverts(*offsets):
        return [play(t(offset), page="Advert") for offset in offsets]

    def make_upgrade(offset, user_id=1):
        return play(t(offset), user_id, page="ConfirmUpgrade")

    attributions = replay(
        AdvertUpgrades(lake),
        [make_upgrade(0), make_upgrade(0, 2), *make_adverts(-1801, 1)],
        [make_upgrade(0), *make_adverts(-1800, 0, 0)],
        [make_upgrade(1801), *make_adverts(0)],
    )
    assert to_multiset(attributions) == Counter(
        [(1, t(0), 2, t(0)), (1, t(1801), 1, t(1)), (2, t(0), 0, None)]
    )


@pytest.mark.parametrize(
    "kind",
    [
        LiveUsers,
        HourlyPlays,
        DailyTopSongs,
        DedupePlays,
        ListeningSpells,
        AdvertUpgrades,
    ],
)
def test_small_batch_does_not_read_or_rewrite_unrelated_files(
    spark, lake, replay, kind
):
    def make_user_events(week, user_id):
        return [
            play(t(week * WEEK), user_id, page=page)
            for page in ("NextSong", "ConfirmUpgrade")
        ]

    extra_args = [staged_catalog(spark, [song()])] if kind is DailyTopSongs else []
    job = kind(lake, *extra_args)
    initial_rows = to_multiset(
        replay(job, [*make_user_events(-10, 2), *make_user_events(-20, 3)])
    )
    original_contents = {file: file.read_bytes() for file in data_files(lake.root)}
    for file in original_contents:
        file.write_text("damaged on purpose, so that reading this file fails")
    corrupted_files = data_files(lake.root)

    replay(job, make_user_events(0, 1))
    assert corrupted_files.items() < data_files(lake.root).items()
    for file, content in original_contents.items():
        file.write_bytes(content)
    assert (initial_rows.total(), (to_multiset(job.read()) - initial_rows).total()) == (
        2,
        1,
    )
