import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from dimlake.llm import quality_classifier
from dimlake.llm.byte_network import CHUNK_SIZE, STRIDE, ByteNetwork, Chunks, train
from dimlake.llm.quality_classifier import fit_quality_model, score_quality
from dimlake.llm.queries import quality_scores
from tests.llm.support import collect_by_id, documents, prose, read_corpus_rows
from tests.support import to_multiset, frame

LABELS_SCHEMA = "doc_id long, label int"


def junk(count, seed):
    """Return deliberately corrupted prose to use as a low-quality example."""
    return prose(count, seed).replace(" ", "### ")


@pytest.fixture(scope="module")
def model():
    texts = [(prose if i % 2 else junk)(40, i).encode() for i in range(40)]
    return train(texts, [i % 2 for i in range(40)], steps=60)


@pytest.fixture
def sample(monkeypatch):
    """Stub out training and capture the (text, label) pairs passed to it."""
    captured = []

    def fake_train(texts, labels, *args):
        captured.extend(zip(map(bytes.decode, texts), labels))
        return ByteNetwork.untrained(0)

    monkeypatch.setattr(quality_classifier, "train", fake_train)
    return captured


@pytest.mark.parametrize(
    "length", [0, 1, CHUNK_SIZE, CHUNK_SIZE + 1, CHUNK_SIZE + STRIDE, 5000]
)
def test_chunks_overlap_and_cover_the_whole_text(length):
    text = np.random.default_rng(0).bytes(length)
    chunks = Chunks.of([b"other", text])
    first, *rest = chunks.symbols[chunks.text == 1]
    joined = np.concatenate([first, *(chunk[CHUNK_SIZE - STRIDE :] for chunk in rest)])
    assert bytes(joined[joined < 256].tolist()) == text
    assert chunks.share[chunks.text == 1].sum() == pytest.approx(1)


def test_chunk_sampling_is_capped_per_step_and_eventually_covers_long_text():
    rng = np.random.default_rng(0)
    chunks = Chunks.of([b"short", rng.bytes(20_000), b"left out"])
    seen = set()
    for _ in range(200):
        batch = chunks.draw(np.array([1, 0]), 8, rng)
        assert batch.text.tolist() == [0] * 8 + [1]
        assert np.bincount(batch.text, batch.share) == pytest.approx(1)
        seen.update(map(bytes, batch.symbols))
    assert seen == set(map(bytes, chunks.symbols[chunks.text < 2]))


def test_training_separates_texts_with_long_common_prefix():
    prefix = prose(10_000, 0)
    texts = [
        (prefix + make_text(10_000, 1) * 50).encode() for make_text in (junk, prose)
    ]
    bad_score, good_score = train(texts, [0, 1], steps=100).predict(texts)
    assert bad_score < 0.1 and good_score > 0.9


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    network = ByteNetwork.untrained(1)
    network.output += rng.normal(size=network.output.shape)
    texts = [rng.bytes(600), b"", rng.bytes(40)]
    labels = np.array([1.0, 0.0, 0.0])

    def compute_loss():
        return -np.log(np.abs(1 - labels - network.predict(texts))).mean()

    for name, grad in vars(network.gradient(Chunks.of(texts), labels)).items():
        weights = getattr(network, name)
        step = 1e-3 * grad / np.linalg.norm(grad)
        weights += step
        loss_plus = compute_loss()
        weights -= 2 * step
        loss_minus = compute_loss()
        weights += step
        assert (loss_plus - loss_minus) / 2 == pytest.approx(
            (grad * step).sum(), rel=0.02
        )


def test_start_and_end_of_long_text_are_weighted_equally(model):
    good, bad = prose(2_000, 1), junk(100_000, 2)
    good_only, bad_first, bad_last = model.predict(
        [text.encode() for text in (good, bad + good, good + bad)]
    )
    assert good_only > 0.9 and bad_first < 0.1
    assert bad_last == pytest.approx(bad_first, abs=0.01)


def test_scores_edge_case_rows(spark, model):
    rows = [
        (1, None),
        (2, ""),
        (None, prose(150_000, 1)),
        (4, junk(30, 1)),
        (4, junk(30, 1)),
    ]
    docs = documents(spark, rows).withColumns(
        {"score": F.lit("old"), "label": F.lit(7)}
    )
    scored = score_quality(docs, model).collect()
    assert Counter((row.doc_id, row.text) for row in scored) == Counter(rows)
    for row in scored:
        assert row.score == pytest.approx(model.predict([(row.text or "").encode()])[0])
        assert (row.predicted, row.label) == (row.score >= 0.7, 7)
    assert score_quality(documents(spark, []), model).count() == 0


def test_fit_handles_duplicate_invalid_and_unmatched_labels(spark, sample):
    docs = documents(
        spark, [(1, "a"), (1, "longer"), (2, None), (3, "c"), (4, "d"), (None, "e")]
    )
    labels = frame(
        spark,
        LABELS_SCHEMA,
        [(1, 1), (1, 0), (2, 1), (3, None), (4, 5), (None, 1), (9, 1)],
    )
    fit_quality_model(
        docs.withColumn("label", F.lit(1)), labels.withColumn("text", F.lit("x"))
    )
    assert sorted(sample) == [("", 1), ("longer", 0)]


@pytest.mark.parametrize(
    ("bounds", "size"), [({"max_rows": 5}, 5), ({"max_bytes": 35}, 3)]
)
def test_training_sample_respects_row_and_byte_limits(spark, sample, bounds, size):
    labels = frame(spark, LABELS_SCHEMA, [(i, 1) for i in range(20)])
    fit_quality_model(documents(spark, ["0123456789"] * 20), labels, **bounds)
    assert len(sample) == size


def test_scores_default_to_one_half_without_labels(spark):
    docs = documents(spark, ["a", None])
    model = fit_quality_model(docs, frame(spark, LABELS_SCHEMA, []))
    assert to_multiset(score_quality(docs, model), "score", "predicted") == Counter(
        {(0.5, 0): 2}
    )


def test_held_out_documents_are_excluded_from_training(spark, corpus_dir, sample):
    quality_scores(spark, corpus_dir)
    texts = {
        doc["doc_id"]: doc["text"] for doc in read_corpus_rows(corpus_dir, "documents")
    }
    assert Counter(sample) == Counter(
        (texts[row["doc_id"]], row["quality"])
        for row in read_corpus_rows(corpus_dir, "labels")
        if zlib.crc32(str(row["doc_id"]).encode()) % 4 != 2
    )


def test_held_out_accuracy_exceeds_threshold_for_both_classes(spark, data_dir):
    rows_by_id = collect_by_id(quality_scores(spark, str(data_dir / "sf0.1")))
    labels = {
        row["doc_id"]: row["quality"]
        for row in read_corpus_rows(data_dir / "sf0.1", "labels")
    }
    for label in (0, 1):
        held_out = [
            row
            for doc_id, row in rows_by_id.items()
            if row.held_out and labels.get(doc_id) == label
        ]
        assert np.mean([row.predicted == label for row in held_out]) > 0.93
