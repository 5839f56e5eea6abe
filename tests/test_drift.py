from datetime import date

from dimlake.quality.drift import schema_drift, table_changes, volume_anomalies
from dimlake.sources.feeds import LOG_FEED
from dimlake.sources.layout import Table
from tests.support import at, to_multiset, frame, play, staged_events


def test_schema_drift_reports_wrong_case_nested_and_unknown_fields(spark):
    # All lines, including the malformed ones, are synthetic.
    texts = [
        '{"userid": 1, "ts": [1], "page": "{x}"}',
        '{"userid": null, "new": {}}',
        "{",
        "[1]",
    ]
    rows = [(f"log_data/1/1/{n}.json", text) for n, text in enumerate(texts)]
    lines = frame(
        spark, "file_path string, line_text string", [*rows, ("stray.json", texts[0])]
    )
    assert set(
        to_multiset(schema_drift(lines, LOG_FEED), "field", "finding", "n_records")
    ) == {
        ("userid", "wrong_case", 2),
        ("ts", "nested", 1),
        ("new", "unknown", 1),
    }


def test_flags_volume_drops_and_spikes_but_not_weekly_seasonality(spark):
    daily_counts = {day: 30 if day % 7 == 3 else 10 for day in range(56)} | {
        15: 0,
        23: 30,
    }
    events = [
        play(at("2025-01-01", day * 86_400))
        for day, n in daily_counts.items()
        for _ in range(n)
    ]
    result = volume_anomalies(
        staged_events(spark, [*events, play("1970-01-01"), play(None)])
    )
    assert result.count() == 57
    assert set(to_multiset(result.dropna())) == {
        (date(2025, 1, 16), 0, 10, "drop"),
        (date(2025, 1, 24), 30, 10, "spike"),
    }


def test_flags_spike_and_final_week_drop_with_short_history(spark):
    daily_counts = dict.fromkeys(range(21), 4) | {8: 200, 18: 0}
    events = [
        play(at("2025-01-01", day * 86_400))
        for day, n in daily_counts.items()
        for _ in range(n)
    ]
    result = volume_anomalies(staged_events(spark, events))
    assert result.count() == 21
    assert set(to_multiset(result.dropna())) == {
        (date(2025, 1, 9), 200, 4, "spike"),
        (date(2025, 1, 19), 0, 4, "drop"),
    }


def test_days_without_baseline_are_listed_but_not_flagged(spark):
    result = volume_anomalies(
        staged_events(spark, [play("2025-01-01"), play("2025-01-03")])
    )
    assert to_multiset(result, "n_events", "finding") == {(1, None): 2, (0, None): 1}


def test_key_counts_as_changed_when_any_of_its_rows_differ(spark):
    table = Table("notes", "id int, text string", key=("id",))
    old_df = frame(spark, table.columns, [(1, None), (2, "a"), (3, "a"), (4, "gone")])
    new_df = frame(
        spark, table.columns, [(1, None), (2, "b"), (3, "a"), (3, "a"), (5, "come")]
    )
    assert to_multiset(table_changes({table: old_df}, {table: new_df})) == {
        ("notes", 1, 1, 2, 1): 1
    }
