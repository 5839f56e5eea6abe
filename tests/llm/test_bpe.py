import json
import os
import random
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from dimlake.llm.bpe import ByteBpe, decode, encode
from dimlake.llm.queries import TOKENIZER_FILE, token_round_trip
from tests.llm.support import collect_by_id, documents, prose, sha256, read_corpus_rows
from tests.support import NON_DEFAULT_CONF, to_multiset, frame, physical_plan, settings

# Pre-tokenization edge cases, including letters and digits added in recent Unicode versions.
TEXT_FRAGMENTS = [
    " ",
    " ",
    "  ",
    "\n",
    "\r\n",
    "\t",
    "\u00a0",
    "\u0085",
    "\u3000",
    "\u200b",
    "\x1c",
    "\0",
]
TEXT_FRAGMENTS += [
    "a",
    "The",
    "é",
    "e\u0301",
    "中文",
    "😀",
    "12",
    "²",
    "'",
    "'s",
    "'ll",
    ".",
    "?!",
    "_",
    "-",
]
TEXT_FRAGMENTS += [
    "<|endoftext|>",
    "<|",
    "|>",
    "\U00031350",
    "\U0001e4f0",
    "\u180e",
    "\ufffd",
    "。",
]


@pytest.fixture(scope="module")
def path():
    return Path(os.environ["TOKENIZER_DIR"]) / TOKENIZER_FILE


@pytest.fixture(scope="module")
def bpe(path):
    return ByteBpe.from_file(path)


@pytest.fixture(scope="module")
def library(path):
    return Tokenizer.from_file(str(path))


def edge_case_texts(count):
    rng = random.Random(0)
    return ["".join(rng.choices(TEXT_FRAGMENTS, k=k % 25)) for k in range(count)]


def assert_matches_reference_tokenizer(spark, bpe, reference, texts):
    actual = collect_by_id(decode(encode(documents(spark, texts), bpe), bpe))
    assert len(actual) == len(texts)
    for doc_id, text in enumerate(texts):
        assert (
            actual[doc_id].ids
            == reference.encode(text or "", add_special_tokens=False).ids
        )
        assert actual[doc_id].decoded == (text or "")


def test_edge_case_and_long_texts_match_reference_tokenizer(spark, bpe, library):
    long_texts = [prose(200_000, 1), "x" * 30_000, " " * 30_000]
    with settings(spark, NON_DEFAULT_CONF):
        assert_matches_reference_tokenizer(
            spark, bpe, library, [None, *edge_case_texts(4000), *long_texts]
        )


def test_handles_small_arrow_batches(spark, bpe, library):
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}):
        assert_matches_reference_tokenizer(
            spark, bpe, library, [None] * 9 + edge_case_texts(60)
        )


def test_handles_partitioning_change_between_scans(
    spark, bpe, library, misdirected_inboxes
):
    assert_matches_reference_tokenizer(spark, bpe, library, edge_case_texts(100))


def test_decoding_arbitrary_ids_matches_reference_tokenizer(spark, bpe, library):
    rng = random.Random(0)
    id_lists = [
        rng.choices([*range(94, 300), 50256, 60000], k=k % 9) for k in range(500)
    ]
    df = frame(
        spark,
        "doc_id long, ids array<int>",
        list(enumerate([*id_lists, None, [None, 64]])),
    )
    actual = collect_by_id(decode(df, bpe, keep_ids=False))
    expected = [library.decode(ids, skip_special_tokens=False) for ids in id_lists] + [
        "",
        "a",
    ]
    assert [actual[doc_id].decoded for doc_id in range(len(expected))] == expected


def test_handles_duplicates_null_ids_conflicting_columns_and_empty_input(spark, bpe):
    rows = [(1, "a b"), (1, "a b"), (1, "c"), (None, "d")]
    extra_columns = {
        name: F.lit(name) for name in ("ids", "words", "task", "position", "row")
    }
    result = decode(encode(documents(spark, rows).withColumns(extra_columns), bpe), bpe)
    actual = to_multiset(
        result, "doc_id", "decoded", "words", "task", "position", "row"
    )
    assert actual == Counter((*row, "words", "task", "position", "row") for row in rows)
    assert decode(encode(documents(spark, []), bpe), bpe).count() == 0


def test_rejects_tokenizer_with_normalizer(path, tmp_path):
    config = json.loads(path.read_text(encoding="utf-8")) | {
        "normalizer": {"type": "NFC"}
    }
    (tmp_path / "changed.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="each word on its own"):
        ByteBpe.from_file(tmp_path / "changed.json")


def test_query_matches_reference_tokenizer_without_shuffling_text(
    spark, corpus_dir, library
):
    result = token_round_trip(spark, corpus_dir)
    expected = {}
    for doc in read_corpus_rows(corpus_dir, "documents"):
        ids = library.encode(doc["text"], add_special_tokens=False).ids
        digests = sha256(",".join(map(str, ids))), sha256(library.decode(ids, False))
        expected[doc["doc_id"]] = (doc["doc_id"], len(ids), *digests)
    assert collect_by_id(result) == expected
    assert "hashpartitioning" not in physical_plan(result)
