"""Synthetic data and comparison helpers shared by the corpus operator tests."""

import hashlib
import random
import re

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from dimlake.crosscheck import build_duckdb_sql
from dimlake.workspace import materialize
from tests.support import frame

_SYLLABLES = ["ka", "lo", "mi", "ne", "ru", "sa", "te", "vo", "zü", "bé", "do", "fi"]

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Names that the operators use for their output and intermediate columns.
CONFLICTING_COLUMNS = (
    "kept",
    "size",
    "copies",
    "key",
    "id",
    "ids",
    "row",
    "task",
    "label",
    "rank",
    "_extra5",
)


def documents(spark, rows, partitions=3):
    """Materialize a DataFrame from ``(doc_id, text)`` pairs, or from texts numbered from 0."""
    pairs = [row if isinstance(row, tuple) else (i, row) for i, row in enumerate(rows)]
    return materialize(
        frame(spark, "doc_id long, text string", pairs).repartition(partitions)
    )


def with_conflicting_columns(df):
    """Add each of ``CONFLICTING_COLUMNS`` as a literal column containing its own name."""
    return df.withColumns({name: F.lit(name) for name in CONFLICTING_COLUMNS})


def edge_case_documents():
    """Return rows with nulls in each column, empty and long texts, a tie and duplicate rows/IDs."""
    pairs = [
        (1, prose(40, 1)),
        (1, prose(40, 1)),
        (2, prose(40, 1)),
        (3, prose(40, 3)),
        (3, prose(40, 4)),
        (None, prose(40, 5)),
        (6, None),
        (7, ""),
        (8, prose(30_000, 8)),
    ]
    return [
        (doc_id, text, None, "web" if doc_id == 8 else None, None)
        for doc_id, text in pairs
    ]


def random_words(count, seed):
    rng = random.Random(seed)
    return ["".join(rng.choices(_SYLLABLES, k=4)) for _ in range(count)]


def prose(count, seed):
    return " ".join(random_words(count, seed)) + "."


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def collect_by_id(df):
    """Collect a DataFrame into a dict keyed by its first column, which must be unique."""
    rows = df.collect()
    assert len({row[0] for row in rows}) == len(rows)
    return {row[0]: row for row in rows}


def read_corpus_rows(corpus_dir, table):
    return pq.read_table(f"{corpus_dir}/{table}.parquet").to_pylist()


def run_reference_sql(corpus_dir, table, query_name):
    """Run the named reference query on a corpus table in DuckDB and return an Arrow table."""
    with duckdb.connect() as conn:
        conn.sql(f"CREATE VIEW {table} AS FROM '{corpus_dir}/{table}.parquet'")
        return conn.sql(build_duckdb_sql(query_name)).to_arrow_table()
