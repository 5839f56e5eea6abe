"""Compare approximate results with exact ones, including on data that exceeds sketch capacity."""

import math

import pytest
from pyspark.sql import functions as F

from dimlake.analytics import estimates, queries
from dimlake.crosscheck import build_duckdb_sql
from dimlake.functions.times import from_epoch_seconds
from dimlake.model.tables import FACT_SONGPLAYS
from dimlake.operators.frequent import find_frequent_keys
from tests.support import NON_DEFAULT_CONF, to_multiset, run_duckdb, settings, values


@pytest.fixture(params=["sample", "odd"])
def archive(request, spark, data_dir, odd_archive):
    with settings(spark, NON_DEFAULT_CONF if request.param == "odd" else {}):
        yield odd_archive if request.param == "odd" else str(data_dir / "sf0.1")


def run_exact_query(archive, source_name, query):
    """Return the rows of a DuckDB query, exposing the named reference SQL as the ``source`` CTE."""
    table = run_duckdb(
        archive, f"WITH source AS ({build_duckdb_sql(source_name)}) {query}"
    )
    return list(zip(*(column.to_pylist() for column in table.columns)))


def assert_close(approx_df, exact_rows):
    """Assert that rows match exactly, except that the last column may differ by 5% or by 2."""
    expected = {
        row[:-1]: pytest.approx(row[-1], rel=0.05, abs=2) if row[-1] else 0
        for row in exact_rows
    }
    assert {row[:-1]: row[-1] for row in to_multiset(approx_df)} == expected


def test_artist_listeners(spark, archive):
    query = """SELECT year, month, artist_id, count(*), count(DISTINCT user_id)
               FROM source WHERE artist_id IS NOT NULL GROUP BY ALL"""
    exact_rows = run_exact_query(archive, "fact_songplays", query)
    assert_close(queries.approx_artist_listeners(spark, archive), exact_rows)


def test_active_users(spark, archive):
    query = """SELECT grain, date_trunc(nullif(grain, 'all'), ts)::DATE, count(*),
                      count(DISTINCT user_id)
               FROM (SELECT *, unnest(['day', 'week', 'month', 'all']) AS grain FROM source)
               WHERE user_id IS NOT NULL GROUP BY ALL"""
    assert_close(
        queries.approx_active_users(spark, archive),
        run_exact_query(archive, "plays", query),
    )


def test_daily_sketches_have_bounded_size_and_count_returning_users_once(spark):
    events = spark.range(1_500_000).select(
        F.lit("NextSong").alias("page"),
        from_epoch_seconds(F.col("id") % 7 * 86_400).alias("ts"),
        (F.col("id") % 500_000).alias("user_id"),
    )
    sketches = estimates.build_daily_listener_sketches(events)
    assert max(values(sketches, F.length("listeners"))) < 17_000
    overall = estimates.approx_active_users(sketches).filter("grain = 'all'").first()
    assert overall.approx_users == pytest.approx(500_000, rel=0.03)


def assert_heavy_hitters(result_rows, exact_counts, min_share):
    total = sum(exact_counts.values())
    approx_counts = {row[:-2]: row[-2] for row in result_rows}
    assert {row[-1] for row in result_rows} == {total}
    assert approx_counts.keys() >= {
        key for key, count in exact_counts.items() if count >= min_share * total
    }
    for key, estimate in approx_counts.items():
        assert (
            exact_counts[key]
            >= min_share * total / 2
            >= abs(estimate - exact_counts[key])
        )


def test_hot_songs(spark, archive):
    query = """SELECT artist_key, title_key, count(*) FROM source
               WHERE artist_key IS NOT NULL AND title_key IS NOT NULL GROUP BY ALL"""
    exact_counts = {
        row[:-1]: row[-1] for row in run_exact_query(archive, "plays", query)
    }
    assert_heavy_hitters(
        to_multiset(queries.approx_hot_songs(spark, archive)), exact_counts, 1 / 2000
    )


def test_finds_frequent_keys_when_cardinality_exceeds_sketch_capacity(spark):
    long_tail_key = F.floor(F.exp(F.pmod(F.hash("id"), 100_000) / 7000)).alias("key")
    df = spark.range(0, 200_000, 1, 16).select(long_tail_key)
    assert_heavy_hitters(
        to_multiset(find_frequent_keys(df, ["key"], 0.01)), to_multiset(df), 0.01
    )


def test_sampling_preserves_full_history_per_listener(spark, archive, lake):
    query = "SELECT user_id, n_plays, first_play, last_play FROM source"
    population = run_exact_query(archive, "user_listening_profile", query)
    sample = to_multiset(queries.sample_listeners(spark, archive, lake.root))
    assert set(sample) <= set(population)
    assert abs(len(sample) - len(population) / 10) <= 1 + 1.2 * math.sqrt(
        len(population)
    )
    assert lake.read(FACT_SONGPLAYS).count() == sum(row[1] for row in sample)


def test_sampling_is_independent_of_id_patterns_and_other_users(spark):
    def sample_user_ids(n_users):
        users = spark.range(n_users).select((F.col("id") * 2**20 * 10).alias("user_id"))
        return set(values(estimates.sample_listeners(users), "user_id"))

    assert len(sample_user_ids(10_000)) == pytest.approx(1000, abs=120)
    assert sample_user_ids(1000) <= sample_user_ids(10_000)
