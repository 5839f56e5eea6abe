"""Boundary tests for reports, using small synthetic inputs and hand-computed expected results."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from dimlake.analytics import charts, listeners, usage
from dimlake.analytics.subscribers import subscriber_movements
from dimlake.model.dimensions import dim_artists, dim_songs, dim_users
from dimlake.model.facts import build_fact_rows
from dimlake.model.wide import wide_plays
from dimlake.quality.deliveries import late_arrival_report
from tests.support import (
    NO_BROADCAST,
    at,
    to_multiset,
    play,
    settings,
    song,
    staged_catalog,
    staged_events,
)

DAY = 86_400


def day(day_of_month, seconds=0):
    """Return midnight on the given day of January 2025, plus `seconds`. January 6 is a Monday."""
    return at("2024-12-31", day_of_month * DAY + seconds)


def january_date(day_of_month):
    return day(day_of_month).date()


@pytest.fixture
def report(spark):
    return lambda report_fn, rows: sorted(
        map(tuple, report_fn(staged_events(spark, rows)).collect())
    )


def test_rolling_active_users_uses_exact_7_and_28_day_windows(report):
    plays = [
        play(day(1), 1),
        play(day(7), 2),
        play(day(8), 2),
        play(day(28), 3),
        play(day(29), 3),
    ]
    assert report(
        listeners.rolling_active_users, [*plays, *plays, play(day(2), None)]
    ) == [
        (january_date(1), 1, 1, 1, 1, 1.0),
        (january_date(7), 1, 2, 2, 1, 1 / 2),
        (january_date(8), 1, 1, 2, 0, 1 / 2),
        (january_date(28), 1, 1, 3, 1, 1 / 3),
        (january_date(29), 1, 1, 2, 0, 1 / 2),
    ]


def test_cohorts_start_on_monday_and_include_users_without_plays(report):
    events = [
        play(day(13, -1), 1, registration=day(13, -1)),
        play(day(13), 1, registration=day(20)),
        play(day(6, -1), 2, registration=day(6)),
        play(day(19), 2),
        play(day(13), 3, registration=day(8), page="Home"),
        play(day(13), 4),
    ]
    assert report(listeners.retention_cohorts, events) == [
        (january_date(6), 0, 3, 1, 1 / 3),
        (january_date(6), 1, 3, 2, 2 / 3),
    ]


def test_funnel_allows_equal_timestamps_but_not_out_of_order_steps(report):
    events = [play(day(1, 10), user_id, level="free") for user_id in (1, 2, 3)]
    events += [
        play(day(1, s), user_id, page="Upgrade")
        for user_id, s in ((1, 10), (2, 9), (3, 30))
    ]
    events += [
        play(day(1, 15), user_id, page="ConfirmUpgrade") for user_id in (1, 2, 3)
    ]
    assert report(
        listeners.upgrade_funnel, [*events, play(day(1, 14), 1, level="paid")]
    ) == [
        (1, "free_play", 3, None, None),
        (2, "saw_offer", 2, 2 / 3, 10.0),
        (3, "confirmed", 1, 1 / 2, 5.0),
        (4, "paid_play", 0, 0.0, None),
    ]


def test_longest_streak_breaks_ties_by_earliest_start(report):
    plays = [play(ts) for ts in (day(2, -1), day(2), day(6), day(7), day(7), day(9))]
    assert report(listeners.listening_streaks, [*plays, play(day(3), 2)]) == [
        (1, 3, 2, january_date(1), january_date(2), 3),
        (2, 1, 1, january_date(3), january_date(3), 0),
    ]


def test_peak_concurrency_rounds_durations_up_and_spans_hour_boundaries(report):
    lengths_by_start = {3590: 10.0, 3595: 9.2, 3605: 1.0, 3000: 0.0, 3001: DAY + 0.5}
    plays = [
        play(day(1, start), length=length) for start, length in lengths_by_start.items()
    ]
    assert report(usage.peak_concurrent_plays, plays) == [
        (day(1), 2, day(1, 3595), 15),
        (day(1, 3600), 1, day(1, 3600), 6),
    ]


def test_late_arrival_report_truncates_delays_and_uses_nearest_rank_quantiles(report):
    plays = [
        play(day(1), landed_at=day(1, delay)) for delay in (-5, 7.9, DAY + 0.9, DAY + 1)
    ]
    assert report(late_arrival_report, plays) == [
        (january_date(1), 4, 1, 7, DAY + 1, DAY + 1)
    ]


def test_subscriber_movements_carries_forward_end_of_day_state(report):
    events = [
        play(day(1), 1, level="free"),
        play(day(1), 1, level="paid"),
        play(day(1), 2, level="paid", item_in_session=9),
        play(day(1), 2, level="free"),
        play(day(2), 3, level="Paid"),
        play(day(3), 2, level="paid"),
        play(day(3), 1, level="paid", page="CloseAccount"),
        play(day(9), 1, level="paid"),
        play(day(10), 2, level="free"),
    ]
    assert report(subscriber_movements, events) == [
        (january_date(1), 1, 1, 1, 0, 0, 0),
        (january_date(3), 0, 1, 0, 1, 0, 1),
        (january_date(9), 0, 2, 1, 0, 0, 0),
        (january_date(10), 1, 1, 0, 0, 1, 0),
    ]


def test_trending_songs_requires_gain_over_7_day_baseline(spark):
    plays = [play(day(1))] * 7 + [
        play(day(8)),
        play(day(9)),
        play(day(9), song="Other"),
    ]
    catalog = staged_catalog(spark, [song("S1"), song("S2", title="Other")])
    trending_df = charts.trending_songs(
        build_fact_rows(staged_events(spark, plays), catalog)
    )
    assert sorted(to_multiset(trending_df)) == [
        (january_date(1), 1, "S1", 7, 0, 7.0),
        (january_date(9), 1, "S2", 1, 0, 1.0),
        (january_date(9), 2, "S1", 1, 1, pytest.approx(6 / 7)),
    ]


def test_cube_distinguishes_nulls_from_subtotals_and_does_not_fan_out(spark):
    plays = [play(day(1), level="free", gender=gender) for gender in "MF"] + [
        play(day(1), None)
    ]
    events = staged_events(spark, plays)
    cube = usage.plays_cube(
        build_fact_rows(events, staged_catalog(spark, [song()])), dim_users(events)
    )
    assert cube.count() == 14
    assert set(to_multiset(cube.filter("rolled_up IN (0, 6, 7)"))) == {
        (0, date(2025, 1, 1), "free", "F", 2, 1, 1),
        (0, date(2025, 1, 1), None, None, 1, 0, 1),
        (6, None, None, "F", 2, 1, 1),
        (6, None, None, None, 1, 0, 1),
        (7, None, None, None, 3, 1, 1),
    }


def test_wide_plays_takes_all_attributes_from_first_sorted_dimension_row(
    spark, either_join
):
    plays = [play(day(5), gender="M", level="free"), play(day(5), gender="F")]
    events = staged_events(spark, [*plays, play(day(6), None, song="Unknown")])
    records = [
        song(year=1999, duration=1.0),
        song(title="A", duration=2.0),
        song(title="A"),
    ]
    catalog = staged_catalog(spark, records)
    dimensions = dim_songs(catalog), dim_artists(catalog), dim_users(events)
    wide_df = wide_plays(build_fact_rows(events, catalog), *dimensions)
    columns = (
        "title release_year duration artist_name gender current_level week".split()
    )
    assert to_multiset(wide_df, *columns) == {
        ("A", None, 2.0, "Band", "F", None, 1): 2,
        (*[None] * 6, 2): 1,
    }


def test_reports_with_second_join_do_not_recompute_facts(spark):
    events = staged_events(spark, [play(day(1))] * 900)
    catalog = staged_catalog(spark, [song()])
    evaluation_count = spark.sparkContext.accumulator(0)

    @F.udf("boolean")
    def count_evaluation():
        evaluation_count.add(1)
        return True

    with settings(spark, NO_BROADCAST):
        facts = build_fact_rows(events, catalog).filter(
            count_evaluation.asNondeterministic()()
        )
        usage.plays_cube(facts, dim_users(events)).collect()
        charts.catalog_reach_by_decade(facts, dim_songs(catalog)).collect()
    assert evaluation_count.value == 2 * 900
