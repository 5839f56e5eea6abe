import hashlib
from collections import Counter
from datetime import date

import pyarrow.parquet as pq
import pytest

from dimlake.filesystem import FileSystem
from dimlake.model.dimensions import dim_time, dim_users
from dimlake.model.facts import build_fact_rows, build_repairable_facts
from dimlake.model.tables import DIM_TIME, DIM_USERS, FACT_SONGPLAYS, REPAIRABLE_FACTS
from dimlake.plans.compaction import compact, compaction_report
from dimlake.plans.erasure import get_closed_accounts, erase_users
from dimlake.plans.fact_store import FactStore
from dimlake.plans.incremental import (
    DELIVERED_FACTS,
    ShrinkingBackfillError,
    backfill_month,
    load_delivery,
)
from dimlake.plans.merges import CURRENT_SONGS, CURRENT_USERS, merge_songs, upsert_users
from dimlake.plans.rematch import rematch_plays
from dimlake.plans.suppression import ERASED_USERS, record_erased_users
from dimlake.sources.buckets import BucketStore
from dimlake.sources.lake import Lake
from tests.support import (
    at,
    to_multiset,
    data_files,
    physical_plan,
    play,
    song,
    staged_catalog,
    staged_events,
    stopping_at,
    values,
)

NOVEMBER = "year=2024/month=11"
DECEMBER = "year=2024/month=12"


@pytest.fixture
def catalog(spark):
    return staged_catalog(spark, [song()])


def month_files(lake, partition):
    return data_files(f"{lake.path(FACT_SONGPLAYS)}/{partition}")


def store_repairable_facts(lake, events, catalog):
    FactStore(lake, REPAIRABLE_FACTS).overwrite(build_repairable_facts(events, catalog))


def has_unique_ids(lake):
    ids = values(lake.read(FACT_SONGPLAYS), "songplay_id")
    return None not in ids and len(ids) == len(set(ids))


def test_read_period_prunes_partitions_outside_date_range(spark, lake, catalog):
    days = [
        "2024-11-30",
        "2024-12-23",
        "2024-12-24",
        "2025-01-31",
        "2025-02-01",
        "2025-12-25",
    ]
    store = FactStore(lake)
    store.overwrite(build_fact_rows(staged_events(spark, map(play, days)), catalog))
    for partition in (NOVEMBER, "year=2025/month=2", "year=2025/month=12"):
        for file in month_files(lake, partition):
            file.write_text("damaged on purpose, so that reading this file fails")
    period_df = store.read_period(date(2024, 12, 24), date(2025, 2, 1))
    assert sorted(values(period_df, "start_time")) == [
        at("2024-12-24"),
        at("2025-01-31"),
    ]


@pytest.mark.parametrize("move", [1, 3])
def test_delivery_is_loaded_exactly_once_despite_failures_and_retries(
    spark, lake, catalog, move
):
    first_batch = staged_events(spark, [play("2024-11-05")] * 2)
    second_batch = staged_events(spark, [play("2024-11-05"), play("2024-12-05")])
    assert load_delivery(lake, first_batch, catalog, 1)
    rows_before = to_multiset(lake.read(DELIVERED_FACTS))

    with stopping_at(FileSystem, "move", move):
        load_delivery(lake, second_batch, catalog, 2)
    assert load_delivery(lake, first_batch, catalog, 3)
    load_delivery(lake, second_batch, catalog, 2)
    assert not load_delivery(lake, second_batch, catalog, 2)

    facts_df = lake.read(DELIVERED_FACTS)
    assert to_multiset(facts_df, "delivery", "month") == {
        (1, 11): 2,
        (2, 11): 1,
        (2, 12): 1,
        (3, 11): 2,
    }
    assert rows_before <= to_multiset(facts_df)
    assert has_unique_ids(lake)


def test_backfill_replaces_only_target_month(spark, lake, catalog):
    initial_plays = [play("2024-11-05"), play("2024-12-05")]
    FactStore(lake).overwrite(
        build_fact_rows(staged_events(spark, initial_plays), catalog)
    )
    november_files = month_files(lake, NOVEMBER)
    all_events = staged_events(
        spark, [*initial_plays, *initial_plays, play("2025-01-05")]
    )
    for _ in range(2):
        backfill_month(lake, all_events, catalog, 2024, 12)
        assert to_multiset(lake.read(FACT_SONGPLAYS), "month") == {(11,): 1, (12,): 2}
    assert month_files(lake, NOVEMBER) == november_files
    assert has_unique_ids(lake)


def test_backfill_rejects_incomplete_input(spark, lake, catalog):
    load_delivery(lake, staged_events(spark, [play("2024-12-05")]), catalog, 1)
    with pytest.raises(ShrinkingBackfillError):
        backfill_month(lake, staged_events(spark, []), catalog, 2024, 12)
    assert lake.read(FACT_SONGPLAYS).count() == 1
    backfill_month(lake, staged_events(spark, []), catalog, 2024, 12, allow_fewer=True)
    assert lake.read(FACT_SONGPLAYS).count() == 0


def test_loads_and_backfills_extend_the_time_dimension(spark, lake, catalog):
    plays = [play("2024-11-05"), play("2024-12-05"), play("2024-12-06")]
    lake.write(DIM_TIME, dim_time(staged_events(spark, plays[:1])))
    load_delivery(lake, staged_events(spark, plays[:2]), catalog, 1)
    assert lake.read(DIM_TIME).count() == 2
    backfill_month(lake, staged_events(spark, plays), catalog, 2024, 12)
    assert sorted(values(lake.read(DIM_TIME), "start_time")) == [
        row["ts"] for row in plays
    ]


def test_read_period_includes_new_partition_from_interrupted_load(spark, lake, catalog):
    with stopping_at(FileSystem, "move", 2):
        load_delivery(lake, staged_events(spark, [play("2024-12-05")]), catalog, 1)
    assert FactStore(lake).read_period(date(2024, 11, 1), date(2025, 1, 1)).count() == 1


def test_rematch_preserves_columns_from_other_loads(spark, lake, catalog):
    events = staged_events(spark, [play("2024-12-05", song="Late")])
    store_repairable_facts(lake, events, catalog)
    load_delivery(lake, events, catalog, 7)
    rematch_plays(lake, staged_catalog(spark, [song(title="Late")]))
    assert to_multiset(lake.read(DELIVERED_FACTS), "delivery", "song_id") == {
        (7, "S1"): 1,
        (None, "S1"): 1,
    }


@pytest.mark.parametrize("order", [[0, 1, 2], [2, 1, 0, 1]])
def test_user_upserts_are_order_independent_and_idempotent(spark, lake, order):
    deliveries = [
        [play("2024-12-05", item_in_session=2, level="paid"), play("2024-12-01", None)],
        [
            play("2024-11-01", level="free", gender="F"),
            play("2024-11-02", 2, level="free"),
        ],
        [
            play("2024-12-05", item_in_session=1, level="free"),
            play("2024-12-05", level="free"),
        ],
    ]
    for index in order:
        upsert_users(lake, staged_events(spark, deliveries[index]))
    users = BucketStore(lake, CURRENT_USERS).read()
    timestamp_cols = ["first_seen", "last_seen"]
    assert sorted(
        users.select("user_id", "level", "gender", *timestamp_cols).collect()
    ) == [
        (1, "paid", None, at("2024-11-01"), at("2024-12-05")),
        (2, "free", None, at("2024-11-02"), at("2024-11-02")),
    ]


@pytest.mark.parametrize("order", [[0, 1], [1, 0, 0]])
def test_merge_songs_keeps_latest_record_regardless_of_load_order(spark, lake, order):
    old_ts = at("2024-11-01")
    new_ts = at("2024-11-01", 0.000001)
    deliveries = [
        [song(title="A", year=1999, landed_at=old_ts), song(None, landed_at=old_ts)],
        [song(title=None, landed_at=new_ts), song(title="Z", year=0, landed_at=new_ts)],
    ]
    for index in order:
        merge_songs(lake, staged_catalog(spark, deliveries[index]))
    songs = BucketStore(lake, CURRENT_SONGS).read()
    assert to_multiset(songs) == {
        ("S1", "Z", "A1", "Band", None, None, old_ts, new_ts): 1
    }


def test_rematch_updates_only_unmatched_plays(spark, lake, catalog, either_join):
    titles = ["Tune", "Late", "Idless", "Never", None]
    plays = [
        play("2024-11-05", 9),
        *(play("2024-12-05", n, song=t) for n, t in enumerate(titles)),
    ]
    store_repairable_facts(lake, staged_events(spark, plays), catalog)
    rows_before = to_multiset(lake.read(REPAIRABLE_FACTS))
    november_files = month_files(lake, NOVEMBER)

    records = [song("S2"), *[song("S3", title="LATE")] * 2, song(None, title="Idless")]
    assert rematch_plays(lake, staged_catalog(spark, records)) == [DECEMBER]
    facts_df = lake.read(REPAIRABLE_FACTS)
    assert to_multiset(
        facts_df.filter("month = 12"), "user_id", "song_id", "matched_in"
    ) == {
        (0, "S1", "early"): 1,
        (1, "S3", "late"): 2,
        (2, None, "late"): 1,
        (3, None, "none"): 1,
        (4, None, "none"): 1,
    }
    assert to_multiset(facts_df.filter("matched_in != 'late'")) <= rows_before
    assert month_files(lake, NOVEMBER) == november_files
    assert has_unique_ids(lake)
    assert rematch_plays(lake, staged_catalog(spark, records)) == []


def test_rematch_looks_up_unmatched_plays_with_single_join(
    spark, lake, catalog, either_join, monkeypatch
):
    plans = []
    original_replace_partitions = Lake.replace_partitions

    def spy_replace_partitions(self, table, partitions, rows, **options):
        plans.append(physical_plan(rows))
        original_replace_partitions(self, table, partitions, rows, **options)

    plays = [
        play("2024-12-05", song=title) for title in ("Tune", "Late", "Never", None)
    ]
    store_repairable_facts(lake, staged_events(spark, plays * 2), catalog)
    monkeypatch.setattr(Lake, "replace_partitions", spy_replace_partitions)
    rematch_plays(
        lake, staged_catalog(spark, [song(title="Late"), song(title=None)] * 2)
    )

    (plan,) = plans
    scans = [
        line
        for line in plan.splitlines()
        if "FileScan" in line and "user_agent" in line
    ]
    assert (plan.count("Join ["), len(scans)) == (1, 2)
    label_counts = Counter(values(lake.read(REPAIRABLE_FACTS), "matched_in"))
    assert label_counts == {"early": 2, "late": 4, "none": 4}
    assert has_unique_ids(lake)


def test_rematch_adds_no_rows_for_erased_users(spark, lake, catalog, either_join):
    plays = [
        play("2024-12-05", user, song=t)
        for user in (1, 2, None)
        for t in ("Late", "Never")
    ]
    events = staged_events(spark, plays)
    store_repairable_facts(lake, events, catalog)
    record_erased_users(lake, events.filter("user_id = 1").select("user_id").distinct())
    assert rematch_plays(lake, staged_catalog(spark, [])) == []
    rematch_plays(lake, staged_catalog(spark, [song(title="Late")]))
    expected = [(1, "none"), (2, "none"), (None, "none"), (2, "late"), (None, "late")]
    assert to_multiset(lake.read(REPAIRABLE_FACTS), "user_id", "matched_in") == Counter(
        expected
    )


def test_compaction_preserves_rows_and_columns_when_interrupted(spark, lake, catalog):
    for delivery in range(8):
        plays = [play("2024-12-05", n) for n in range(35)] + [play("2024-11-05")]
        load_delivery(lake, staged_events(spark, plays), catalog, delivery)
    rows_before = to_multiset(lake.read(DELIVERED_FACTS))

    with stopping_at(FileSystem, "move"):
        compact(lake, FACT_SONGPLAYS, rows_per_file=100)
    assert to_multiset(lake.read(DELIVERED_FACTS)) == rows_before
    report = compaction_report(lake, compact(lake, FACT_SONGPLAYS, rows_per_file=100))
    assert to_multiset(lake.read(DELIVERED_FACTS)) == rows_before

    november, december = report.orderBy("month").collect()
    assert (november.files_before, december.files_before, december.n_rows) == (
        8,
        8,
        280,
    )
    assert 1 <= november.files_after <= 2 and 3 <= december.files_after <= 6
    for file in month_files(lake, DECEMBER):
        ids = pq.ParquetFile(file).read()["songplay_id"].to_pylist()
        assert ids == sorted(ids) and len(ids) <= 100

    compacted_files = data_files(lake.root)
    compact(lake, FACT_SONGPLAYS, rows_per_file=100)
    assert data_files(lake.root) == compacted_files


def test_compaction_splits_file_exceeding_row_limit(spark, lake, catalog):
    load_delivery(lake, staged_events(spark, [play("2024-12-05")] * 250), catalog, 1)
    (stats,) = compact(lake, FACT_SONGPLAYS, rows_per_file=100)
    assert stats.files_before == 1 and 3 <= stats.files_after <= 6


def test_erasure_removes_user_from_all_data_files(spark, lake, catalog, either_join):
    plays = [play("2024-11-05", 2), play("2024-12-05"), play("2025-01-05")]
    plays.append(play("2024-12-06", None))
    account_closures = [play(None, user, page="CloseAccount") for user in (1, 1, None)]
    events = staged_events(spark, plays + account_closures)
    lake.write(DIM_USERS, dim_users(events))
    load_delivery(lake, events, catalog, 7)
    november_files = month_files(lake, NOVEMBER)

    assert erase_users(lake, get_closed_accounts(events)) == {
        "dim_users": {"": 1},
        "fact_songplays": {DECEMBER: 1, "year=2025/month=1": 1},
    }
    assert values(lake.read(ERASED_USERS), "user_digest") == [
        hashlib.sha256(b"1").digest()
    ]
    for file in (
        data_files(lake.root).keys() - data_files(lake.path(ERASED_USERS)).keys()
    ):
        assert 1 not in pq.ParquetFile(file).read()["user_id"].to_pylist()
    assert to_multiset(lake.read(DELIVERED_FACTS), "user_id", "delivery") == Counter(
        [(2, 7), (None, 7)]
    )
    assert month_files(lake, NOVEMBER) == november_files
    assert not any(erase_users(lake, get_closed_accounts(events)).values())
