"""Train a text quality classifier on a bounded sample of labelled documents and score a corpus."""

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimlake.llm.batches import slice_batches
from dimlake.llm.byte_network import ByteNetwork, train
from dimlake.llm.columns import Carried, only, null_to_empty

_SLICE_BYTES = 1 << 20


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_rows: int = 6000,
    max_bytes: int = 32 << 20,
    steps: int = 500,
    chunks_per_step: int = 64,
    seed: int = 0,
) -> ByteNetwork:
    """Train on the ``text`` of documents whose ``doc_id`` has a ``label`` of 0 or 1 in ``labels``.

    Sampling is deterministic, based on a hash of the id. The sample contains untruncated texts, is
    capped at ``max_rows`` rows and ``max_bytes`` in total, and is the only data collected to the
    driver. Each of the ``steps`` samples a few texts and up to ``chunks_per_step`` chunks from
    anywhere in each text.

    Null ids and other label values are skipped, and null text is treated as empty. Duplicate ids
    are deduplicated to their lowest label and longest text. With no labelled rows, the model
    predicts 0.5 for every text. Other columns are ignored.
    """
    docs = only(docs, "doc_id", "text")
    labels = only(labels, "doc_id", "label")
    label = F.col("label").cast("double")
    valid_labels = (
        labels.filter(label.isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min(label).alias("label"))
    )
    texts = docs.select("doc_id", null_to_empty("text").cast("binary").alias("text"))
    texts = texts.withColumn("size", F.length("text")).filter(
        F.col("size") <= max_bytes
    )

    sizes = texts.groupBy("doc_id").agg(F.max("size").alias("size"))
    labelled = sizes.join(valid_labels, "doc_id")
    sample_rows = (
        labelled.orderBy(F.xxhash64(F.lit(seed), "doc_id"), "doc_id")
        .limit(max_rows)
        .collect()
    )
    cumulative_bytes = accumulate(row["size"] for row in sample_rows)
    sample_rows = [
        row for row, total in zip(sample_rows, cumulative_bytes) if total <= max_bytes
    ]

    sample_keys = docs.sparkSession.createDataFrame(
        sample_rows, labelled.schema
    ).select("doc_id", "size")
    sample_texts = texts.join(F.broadcast(sample_keys), ["doc_id", "size"], "semi")
    text_by_id = dict(sample_texts.groupBy("doc_id").agg(F.min("text")).collect())
    examples = [text_by_id[row.doc_id] for row in sample_rows]
    return train(
        examples, [row.label for row in sample_rows], steps, seed, chunks_per_step
    )


def score_quality(
    docs: DataFrame, model: ByteNetwork, threshold: float = 0.7
) -> DataFrame:
    """Add ``score`` (the probability of label 1) and ``predicted`` (1 if ``score >= threshold``).

    The score depends only on the full ``text``; null is scored as empty text. Rows are scored
    independently without a shuffle, so duplicate rows get the same score and empty input gives
    empty output. Other columns pass through, unless an output column has the same name and
    replaces them.
    """

    @F.arrow_udf("double")
    def predict_probability(text_batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in text_batches:
            slices = slice_batches(
                [pa.record_batch({"text": texts})], "text", _SLICE_BYTES
            )
            scores = [model.predict(batch["text"].to_pylist()) for batch in slices]
            yield pa.array(np.concatenate([[], *scores]))

    carried = Carried(docs)
    # Mark the UDF nondeterministic so a downstream filter on the score does not evaluate it twice.
    score = predict_probability.asNondeterministic()(
        null_to_empty(carried["text"]).cast("binary")
    )
    scored = carried.frame.withColumn("score", score)
    scored = scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
    return carried.restore(scored, "score", "predicted")
