"""Check that every archive query with reference SQL returns exactly the same result as DuckDB."""

from pathlib import Path

import pytest

import dimlake
from dimlake.cli import discover_archive_queries
from dimlake.crosscheck import build_duckdb_sql
from tests.support import (
    NON_DEFAULT_CONF,
    assert_same_table,
    physical_plan,
    run_duckdb,
    settings,
)

QUERIES = discover_archive_queries()
QUERIES_WITH_SQL = sorted(
    QUERIES.keys() & {f.stem for f in Path(dimlake.__file__).parent.rglob("*.sql")}
)

# These queries return a fixed number of rows regardless of the input.
EMPTY_INPUT_ROW_COUNTS = {
    "feed_field_profile": 28,
    "star_integrity_check": 4,
    "dimension_changes": 4,
    "upgrade_funnel": 4,
    "erase_closed_accounts": 1,
}


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_duckdb_on_sample_archive(spark, data_dir, name):
    archive_dir = str(data_dir / "sf0.01")
    result = QUERIES[name](spark, archive_dir)
    assert_same_table(result, run_duckdb(archive_dir, build_duckdb_sql(name)))
    plan = physical_plan(result)
    assert not [
        operator
        for operator in ("CartesianProduct", "NestedLoop", "EvalPython")
        if operator in plan
    ]


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_duckdb_on_edge_cases_with_non_default_conf(spark, odd_archive, name):
    expected = run_duckdb(odd_archive, build_duckdb_sql(name))
    with settings(spark, NON_DEFAULT_CONF):
        result = QUERIES[name](spark, odd_archive)
        assert_same_table(result, expected)
    assert expected.num_rows


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_row_count_on_empty_archive(spark, empty_archive, name):
    assert len(
        QUERIES[name](spark, empty_archive).collect()
    ) == EMPTY_INPUT_ROW_COUNTS.get(name, 0)
