from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from dimlake.workspace import materialize
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    DOCUMENTS_SCHEMA,
    edge_case_documents,
    prose,
    sha256,
    with_conflicting_columns,
)
from tests.support import to_multiset, frame, values

EXPECTED_EDGE_CASE_IDS = {
    "quality_rules": [1, 1, 2, 3, 3, None, 8],
    "exact_dedup": [1, 3, 3, None, 6, 8],
    "near_dedup": [1, 1, 3, 3, None, 6, 7, 8],
    "mix_sources": [1, 1, 2, 3, 3, None, 6, 7] * 3 + [8],
    "tokenize": [1, 1, 2, 3, 3, None, 6, 7, 8],
}


def test_each_stage_processes_previous_stage_output(spark):
    texts = {doc_id: prose(100, doc_id) for doc_id in range(12)} | {
        12: prose(30_000, 12)
    }
    input_texts = texts | {
        20: None,
        21: "",
        22: "Home | Shop | Help\n" * 9,
        30: f"{texts[0]}\nAll rights reserved.",
        40: f"Indeed {texts[1]}",
    }
    rows = [
        (i, text, None, "a" if i == 12 else None, None)
        for i, text in input_texts.items()
    ]
    docs = frame(spark, DOCUMENTS_SCHEMA, rows + rows[:1])
    docs = docs.withColumns({name: F.lit(name) for name in ("kept", "size", "copies")})

    results, input_dtypes = {}, docs.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        assert set(to_multiset(docs, "kept", "size", "copies")) == {
            ("kept", "size", "copies")
        }
        docs = results[name] = materialize(stage(spark, docs, ""))

    ids = {name: sorted(values(result, "doc_id")) for name, result in results.items()}
    assert ids["quality_rules"] == [0, *texts, 30, 40]
    assert ids["exact_dedup"] == [*texts, 40]
    assert ids["near_dedup"] == [*texts]
    assert ids["mix_sources"] == ids["tokenize"] == sorted([*range(12)] * 3 + [12])
    deduplicated = to_multiset(results["near_dedup"], "text", "n_chars")
    assert deduplicated == Counter((text, len(text)) for text in texts.values())
    assert set(to_multiset(docs, "doc_id", "decoded_sha256")) == {
        (d, sha256(t)) for d, t in texts.items()
    }


@pytest.mark.parametrize("name", EXPECTED_EDGE_CASE_IDS)
def test_each_stage_handles_unfiltered_edge_case_rows(spark, name):
    docs = with_conflicting_columns(
        frame(spark, DOCUMENTS_SCHEMA, edge_case_documents())
    )
    docs = materialize(docs).select(
        "*", F.lit(0).alias("TEXT"), F.lit(0).alias("source")
    )
    result = dict(corpus_pipeline.STAGES)[name](spark, docs, "")
    rows = result.collect()
    assert Counter(row.doc_id for row in rows) == Counter(EXPECTED_EDGE_CASE_IDS[name])
    if name != "tokenize":
        assert result.dtypes == docs.dtypes
        assert {row[5:] for row in rows} == {(*CONFLICTING_COLUMNS, 0, 0)}


@pytest.mark.parametrize(
    "texts", [[], [prose(20, 1), None, prose(20, 1)]], ids=["empty", "copies"]
)
def test_pipeline_end_to_end(spark, tmp_path, texts):
    rows = [(doc_id, text, "en", "web", 0) for doc_id, text in enumerate(texts)]
    frame(spark, DOCUMENTS_SCHEMA, rows).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert values(result, "doc_id") == [0][: len(texts)]
    assert result.filter(F.size("ids") != F.col("n_tokens")).isEmpty()
