from collections import Counter

import pytest

from dimlake.llm import queries
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    edge_case_documents,
    with_conflicting_columns,
)
from tests.support import frame

QUERIES = [
    queries.archive_round_trip,
    queries.curve_shards,
    queries.line_quality,
    queries.quality_scores,
    queries.personal_data_spans,
    queries.source_mix,
    queries.url_verdicts,
    queries.near_duplicate_groups,
    queries.token_round_trip,
    queries.exact_duplicate_groups,
]

# All other output columns must be non-null in rows with a non-null ID.
NULLABLE_COLUMNS = {"refers_to", "grown_shard", "rule"}


@pytest.fixture(
    scope="module", params=[edge_case_documents(), []], ids=["odd", "empty"]
)
def corpus(request, spark, tmp_path_factory):
    """Write a corpus and return its path and the multiset of its document/page IDs."""
    corpus_path = tmp_path_factory.mktemp("corpus")
    docs = request.param
    pages = [
        (doc_id, text and f"https://example.org/{text}", text)
        for doc_id, text, *_ in docs
    ]
    labels = [
        (doc_id, [0, 1, None][i % 3], None) for i, (doc_id, *_) in enumerate(docs)
    ]
    tables = {
        "documents": frame(spark, DOCUMENTS_SCHEMA, docs),
        "pages": frame(spark, "page_id long, url string, html string", pages),
        "labels": frame(spark, "doc_id long, quality int, toxic int", labels),
    }
    for name, df in tables.items():
        with_conflicting_columns(df).coalesce(2).write.parquet(
            f"{corpus_path}/{name}.parquet"
        )
    return str(corpus_path), Counter(doc_id for doc_id, *_ in docs)


@pytest.mark.parametrize("query", QUERIES)
def test_query_returns_one_row_per_input_without_unexpected_nulls(spark, corpus, query):
    corpus_path, expected_ids = corpus
    rows = query(spark, corpus_path).collect()
    assert Counter(row[0] for row in rows) == expected_ids
    rows_with_id = (row.asDict() for row in rows if row[0] is not None)
    assert {
        name for row in rows_with_id for name, value in row.items() if value is None
    } <= NULLABLE_COLUMNS
