"""Shared test data builders and assertion helpers."""

import json
from collections import Counter
from contextlib import contextmanager
from datetime import datetime, timedelta
from itertools import count
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from dimlake.sources.feeds import EPOCH_MS, LOG_FEED, SONG_FEED

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}

# Non-default values for the Spark settings that must not affect query results.
NON_DEFAULT_CONF = {
    **NO_BROADCAST,
    "spark.sql.session.timeZone": "America/Los_Angeles",
    "spark.sql.ansi.enabled": "false",
    "spark.sql.caseSensitive": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.shuffle.partitions": "3",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.files.maxPartitionBytes": "32k",
}


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def settings(spark, values):
    original_conf = {key: spark.conf.get(key) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


@contextmanager
def stopping_at(owner, method, call=1):
    """Inject a crash just before the n-th call to ``method`` and assert that the block raises it."""
    original = getattr(owner, method)
    call_counter = count(1)

    def crash_on_nth_call(*args, **kwargs):
        if next(call_counter) == call:
            raise SimulatedCrash("stopped on purpose")
        return original(*args, **kwargs)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(owner, method, crash_on_nth_call)
        with pytest.raises(Exception, match="stopped on purpose"):
            yield


def frame(spark, schema_ddl, rows):
    """Create a DataFrame from a DDL schema and tuples or dicts. Missing columns are null."""
    schema = StructType.fromDDL(schema_ddl)
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def at(text, seconds=0):
    return datetime.fromisoformat(text) + timedelta(seconds=seconds)


def epoch_ms(text):
    return (at(text) - at("1970-01-01")) // timedelta(milliseconds=1)


def play(ts, user_id=1, **fields):
    """Build a staged play event row for :func:`staged_events`."""
    ts = at(ts) if isinstance(ts, str) else ts
    defaults = {"page": "NextSong", "artist": "Band", "song": "Tune", "landed_at": ts}
    return {**defaults, "ts": ts, "user_id": user_id, **fields}


def song(song_id="S1", **fields):
    """Build a staged catalog row for :func:`staged_catalog`."""
    return {
        "song_id": song_id,
        "artist_id": "A1",
        "artist_name": "Band",
        "title": "Tune",
        **fields,
    }


def staged_schema(feed):
    types = (
        ("timestamp_ntz" if f.type == EPOCH_MS else f.type, f.name) for f in feed.fields
    )
    return ", ".join(
        [
            *(f"{name} {data_type}" for data_type, name in types),
            "landed_at timestamp_ntz",
        ]
    )


def staged_events(spark, rows):
    return frame(spark, staged_schema(LOG_FEED), rows)


def staged_catalog(spark, rows):
    return frame(spark, staged_schema(SONG_FEED), rows)


def write_lines(path, lines):
    """Write a JSON Lines file, serializing dicts and writing strings verbatim."""
    path.parent.mkdir(parents=True, exist_ok=True)
    serialized = (line if isinstance(line, str) else json.dumps(line) for line in lines)
    path.write_text("".join(f"{text}\n" for text in serialized), encoding="utf-8")


def to_multiset(df, *columns):
    """Collect a DataFrame as a multiset of tuples, optionally selecting ``columns`` first."""
    return Counter(map(tuple, (df.select(*columns) if columns else df).collect()))


def values(df, column):
    return [row[0] for row in df.select(column).collect()]


def data_files(directory):
    """Map each Parquet file under ``directory`` to its modification time."""
    return {
        file: file.stat().st_mtime_ns for file in Path(directory).rglob("*.parquet")
    }


def physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def run_duckdb(archive_dir, query):
    with duckdb.connect() as conn:
        for table_path in Path(archive_dir).glob("*.parquet"):
            conn.sql(f"CREATE VIEW {table_path.stem} AS FROM '{table_path}'")
        return conn.sql(query).to_arrow_table()


def assert_same_table(result, expected, ignore_columns=()):
    """Assert that a DataFrame equals an Arrow table, ignoring row order and ``ignore_columns``."""
    actual = result.toArrow()
    if "songplay_id" in actual.column_names:
        assert len(actual["songplay_id"].drop_null().unique()) == actual.num_rows
        ignore_columns = [
            *ignore_columns,
            *({"songplay_id"} - set(expected.column_names)),
        ]
    actual = actual.drop_columns(list(ignore_columns))
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows

    float_columns = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    sort_keys = [
        (name, "ascending")
        for name in sorted(actual.column_names, key=float_columns.count)
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    assert (
        actual.drop_columns(float_columns).to_pylist()
        == expected.drop_columns(float_columns).to_pylist()
    )
    for name in float_columns:
        assert actual[name].is_null().equals(expected[name].is_null())
        expected_values = pytest.approx(
            expected[name].drop_null().to_pylist(), rel=1e-9, nan_ok=True
        )
        assert actual[name].drop_null().to_pylist() == expected_values
