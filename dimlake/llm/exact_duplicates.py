"""Exact deduplication that shuffles only a few bytes per unique document.

The algorithm follows Sanders, Schlag and Müller, "Communication efficient algorithms for
fundamental big data problems" (2013):

1. Each partition sorts short fingerprints of its texts and sends each owner (the reducer for a
   hash bucket) its fingerprints as one Golomb-coded message.
2. The owner replies to each message with a bitmap of the fingerprints it received more than once.
3. Each partition reads its bitmaps. Unflagged texts are guaranteed unique. Only the flagged
   candidates are shuffled and grouped by their bytes, which also resolves hash collisions.
"""

import hashlib
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from dimlake.llm import golomb
from dimlake.llm.batches import Batches, map_batches, slice_batches, small_batches
from dimlake.llm.columns import Carried, null_to_empty
from dimlake.llm.inbox import TASK_COLUMN, Inbox
from dimlake.operators.joins import lookup_join
from dimlake.operators.keys import with_unique_key
from dimlake.workspace import Scratch, materialize, estimate_task_count

WHITE_SPACE = " \t\n\v\f\r"

_ROWS_PER_OWNER = 2_000_000
_SLICE_BYTES = 4 << 20

_MESSAGE_SCHEMA = f"{TASK_COLUMN} long, owner long, code binary"
_REPLY_SCHEMA = f"{TASK_COLUMN} long, owner long, bitmap binary"
_SCREENED_SCHEMA = "text_sha256 string, is_suspect boolean, suspect binary"


def find_exact_duplicates(
    docs: DataFrame,
    ignore: str = WHITE_SPACE,
    spare_bits: int = 10,
    keep_text: bool = True,
) -> DataFrame:
    """Add ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` to each document.

    Each duplicate group keeps the text with the most code points, then the smallest ``doc_id``.
    ``text_sha256`` is the digest of the text with the ignored characters removed.

    Null text is treated as empty, and long texts are compared in full. Null ids rank last in ties.
    Exactly one row per group is ``kept``, even among identical rows. Empty input yields empty
    output. Other columns pass through, but result columns replace those of the same name.

    Args:
        ignore: ASCII characters to remove before comparing texts.
        spare_bits: Fingerprint bits beyond the bit length of the row count. About one unique text
            in ``2 ** spare_bits`` is shuffled as a false positive. Never affects the results.
        keep_text: Pass False to drop ``text`` from the result and avoid storing it.
    """
    spark, n_rows = docs.sparkSession, docs.count()
    exchange = _FingerprintExchange(
        ignored=ignore.encode("ascii"),
        bits=min(max(n_rows.bit_length() + spare_bits, 1), 62),
        # The exchange is all-to-all, so use no more owners than necessary.
        n_owners=estimate_task_count(spark, n_rows, _ROWS_PER_OWNER),
    )
    passthrough = Carried(docs)
    text = null_to_empty(passthrough["text"])
    if not keep_text:
        passthrough = passthrough.without("text")
    df = passthrough.frame.select(
        *passthrough.columns,
        F.length(text).alias("length"),
        text.cast("binary").alias("bytes"),
    )

    with Scratch(spark) as scratch, small_batches(spark):
        messages = map_batches(df.select("bytes"), exchange.send, _MESSAGE_SCHEMA)
        sent = Inbox.store(messages, scratch.new_path())
        by_owner = spark.read.schema(_MESSAGE_SCHEMA).parquet(sent.folder)
        by_owner = by_owner.repartition(exchange.n_owners, "owner").groupBy("owner")
        bitmaps = by_owner.applyInArrow(
            _build_duplicate_bitmaps, _REPLY_SCHEMA
        ).repartition(exchange.n_owners, TASK_COLUMN)
        replies = Inbox.store(bitmaps, scratch.new_path())

        schema = StructType(
            [*df.drop("bytes").schema, *StructType.fromDDL(_SCREENED_SCHEMA)]
        )
        screened = map_batches(df, partial(exchange.screen, sent, replies), schema)
        screened = materialize(with_unique_key(screened, "row"))

    verified = _verified(screened.withColumn("id", passthrough["doc_id"]))
    return passthrough.restore(verified, "keep_id", "group_size", "kept", "text_sha256")


@dataclass(frozen=True)
class _FingerprintExchange:
    """The per-partition steps of the exchange: sending fingerprints and applying the replies."""

    ignored: bytes
    bits: int
    n_owners: int

    def send(self, batches: Batches) -> Batches:
        """Emit one message per owner, including each fingerprint at most twice."""
        batch_fingerprints = [
            self._prints(self._texts(batch))
            for batch in slice_batches(batches, "bytes", _SLICE_BYTES)
        ]
        if not batch_fingerprints:
            return
        fingerprints, counts = np.unique(
            np.concatenate(batch_fingerprints), return_counts=True
        )
        values, owners = np.divmod(
            np.repeat(fingerprints, np.minimum(counts, 2)), self.n_owners
        )
        order = np.argsort(owners, kind="stable")
        owners, starts = np.unique(owners[order], return_index=True)
        payloads = [
            golomb.encode(bucket) for bucket in np.split(values[order], starts[1:])
        ]
        task_ids = [TaskContext.get().partitionId()] * len(payloads)
        yield pa.record_batch(
            {TASK_COLUMN: task_ids, "owner": owners, "code": payloads}
        )

    def screen(self, sent: Inbox, replies: Inbox, batches: Batches) -> Batches:
        """Add digests and flag duplicate candidates, keeping the text bytes only for candidates."""
        task_id = TaskContext.get().partitionId()
        bitmaps = {
            reply["owner"]: reply["bitmap"]
            for reply in replies.read(task_id).to_pylist()
        }
        known_unique = set()
        for message in sent.read(task_id).to_pylist():
            fingerprints = (
                golomb.decode(message["code"]) * self.n_owners + message["owner"]
            )
            duplicate_mask = np.unpackbits(
                np.frombuffer(bitmaps[message["owner"]], np.uint8)
            )
            known_unique.update(
                fingerprints[duplicate_mask[: len(fingerprints)] == 0].tolist()
            )

        for batch in slice_batches(batches, "bytes", _SLICE_BYTES):
            texts = self._texts(batch)
            flags = [
                value not in known_unique for value in self._prints(texts).tolist()
            ]
            candidates = [text if flag else None for text, flag in zip(texts, flags)]
            digests = [hashlib.sha256(text).hexdigest() for text in texts]
            yield (
                batch.drop_columns("bytes")
                .append_column("text_sha256", pa.array(digests))
                .append_column("is_suspect", pa.array(flags))
                .append_column("suspect", pa.array(candidates, pa.binary()))
            )

    def _texts(self, batch: pa.RecordBatch) -> list[bytes]:
        return [
            text.translate(None, self.ignored) for text in batch["bytes"].to_pylist()
        ]

    def _prints(self, texts: list[bytes]) -> np.ndarray:
        return np.array(
            [xxhash.xxh3_64_intdigest(x) >> (64 - self.bits) for x in texts], np.int64
        )


def _build_duplicate_bitmaps(messages: pa.Table) -> pa.Table:
    """Build a bitmap for each of an owner's messages, flagging fingerprints seen more than once."""
    decoded = [golomb.decode(payload) for payload in messages["code"].to_pylist()]
    _, inverse, counts = np.unique(
        np.concatenate(decoded), return_inverse=True, return_counts=True
    )
    masks = np.split(
        counts[inverse] > 1, np.cumsum([len(values) for values in decoded])[:-1]
    )
    bitmaps = pa.array([np.packbits(mask).tobytes() for mask in masks], pa.binary())
    return messages.select([TASK_COLUMN, "owner"]).append_column("bitmap", bitmaps)


def _verified(screened: DataFrame) -> DataFrame:
    """Group candidates by their bytes. Each task shuffles one copy of a text, even under skew."""
    candidates = screened.filter("is_suspect")
    sort_key = F.struct(-F.col("length"), F.isnull("id"), "id", "row")
    groups = materialize(
        candidates.groupBy("text_sha256", "suspect")
        .agg(F.min(sort_key).alias("best"), F.count("*").alias("group_size"))
        .selectExpr(
            "text_sha256", "best.id AS keep_id", "best.row AS keep_row", "group_size"
        )
    )
    grouped = lookup_join(
        candidates.drop("suspect"), groups, ["text_sha256"], spread_by="row"
    )
    singleton_cols = {
        "keep_id": F.col("id"),
        "keep_row": F.col("row"),
        "group_size": F.lit(1).cast("long"),
    }
    unique = (
        screened.filter(~F.col("is_suspect"))
        .drop("suspect")
        .withColumns(singleton_cols)
    )
    return unique.unionByName(grouped).withColumn(
        "kept", F.col("row") == F.col("keep_row")
    )
