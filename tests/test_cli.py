import re
from pathlib import Path

import pytest

from dimlake.cli import CATALOG_STREAMS, EVENT_STREAMS, LAKE_REPORTS, main
from dimlake.model.tables import DIM_SONGS, DIM_USERS, FACT_SONGPLAYS
from tests.sample_feeds import JANUARY_EVENTS, write_feeds
from tests.support import to_multiset, data_files, values, write_lines


@pytest.fixture(scope="module")
def feeds(spark, tmp_path_factory):
    return write_feeds(tmp_path_factory.mktemp("feeds"))


@pytest.fixture(scope="module")
def refreshed(feeds, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("refreshed"))
    main(["refresh", feeds, root])
    return root


def test_builds_and_maintains_lake_end_to_end(feeds, lake, tmp_path):
    def count_plays_by_user():
        return to_multiset(lake.read(FACT_SONGPLAYS), "user_id")

    main(["refresh", feeds, lake.root, "--songs-by-year"])
    assert {file.parent.parent.name for file in data_files(lake.path(DIM_SONGS))} == {
        "dim_songs"
    }

    write_lines(tmp_path / "new.json", JANUARY_EVENTS[:1])
    for _ in range(2):
        main(["load-delivery", feeds, lake.root, "1", f"{tmp_path}/new.json"])
    main(["compact", lake.root])
    assert count_plays_by_user() == {(1,): 1, (2,): 5, (None,): 1}
    assert len(data_files(lake.path(FACT_SONGPLAYS))) == 2
    assert len(set(values(lake.read(FACT_SONGPLAYS), "songplay_id"))) == 7

    main(["backfill", feeds, lake.root, "2019", "1", "--also", f"{tmp_path}/new.json"])
    main(["erase-closed", feeds, lake.root])
    assert count_plays_by_user() == {(2,): 5, (None,): 1}


def test_later_jobs_do_not_restore_erased_users(feeds, lake):
    main(["refresh", feeds, lake.root])
    for command, *arguments in [
        ["erase-closed"],
        ["backfill", "2018", "12"],
        ["load-delivery", "1", f"{feeds}/log_data/2018/12/events.json"],
        ["refresh", "--repeatable-ids"],
    ]:
        main([command, feeds, lake.root, *arguments])
        assert set(values(lake.read(FACT_SONGPLAYS), "user_id")) == {2, None}
        assert set(values(lake.read(DIM_USERS), "user_id")) == {2, 4}


@pytest.mark.parametrize("job", [*CATALOG_STREAMS, *EVENT_STREAMS])
def test_each_stream_runs_on_feed_files(feeds, lake, job):
    main(["stream", feeds, lake.root, job, "--files-per-batch", "1"])
    assert lake.files.names(f"{lake.root}/_streams/{job}/commits") == ["0", "1"]


@pytest.mark.parametrize("report", [report.__name__ for report in LAKE_REPORTS])
def test_each_report_runs_on_lake_tables(refreshed, report, capsys):
    main(["report", refreshed, report])
    assert capsys.readouterr().out.startswith("+-")


def test_commands_print_or_write_results(
    spark, feeds, refreshed, odd_archive, tmp_path, capsys
):
    for command, expected in [
        (["sql", refreshed, "SELECT max(title) FROM dim_songs"], "Twin"),
        (["summary", refreshed], "fact_songplays"),
        (["diff", refreshed, refreshed], "n_unchanged"),
        (["files", feeds], "log_data/2019/01/events.json"),
        (["quarantine", feeds, str(tmp_path)], "no_song_id"),
    ]:
        main(command)
        assert expected in capsys.readouterr().out

    main(["query", odd_archive, "upgrade_funnel", "--output", f"{tmp_path}/funnel"])
    assert spark.read.parquet(f"{tmp_path}/funnel").count() == 4
