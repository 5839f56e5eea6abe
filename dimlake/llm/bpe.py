"""Byte-level BPE that encodes each distinct word of a corpus once.

Spark splits the texts into words and deduplicates them into a lookup table, which is far smaller
than the corpus. Each entry is encoded once. The texts are never shuffled: each scan task receives
the lookup rows for its own words and joins them back by position.
"""

import json
import re
from collections.abc import Callable
from dataclasses import dataclass
from functools import cache, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from dimlake.llm.batches import Batches, map_batches, slice_batches
from dimlake.llm.columns import Carried, null_to_empty
from dimlake.llm.inbox import TASK_COLUMN, Inbox
from dimlake.llm.runs import split_into_chunks, reassemble_chunks
from dimlake.workspace import new_app_temp_path, get_shuffle_partitions

# A word includes its leading whitespace and ends before whitespace, or where its initial letters
# are followed by punctuation. No token crosses such a boundary in any Unicode version.
_WORD_PATTERN = r"(?U)\s*+(?:\p{L}++(?=[\s\p{P}])|\S++)|\s++"

_WORDS_PER_CHUNK = 64
_IDS_PER_CHUNK = 16
_TASKS_PER_MASK = 64
_ENCODE_BATCH_BYTES = 64 << 10


@dataclass(frozen=True)
class ByteBpe:
    """A tokenizer in ``tokenizers`` JSON format, and the smallest dtype that fits its token ids."""

    definition: str
    id_type: np.dtype

    @classmethod
    def from_file(cls, path: str | Path) -> "ByteBpe":
        """Load a tokenizer with truncation and padding disabled.

        Raises:
            ValueError: If a word's token ids could depend on the surrounding words.
        """
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        pre_tokenizer = config.get("pre_tokenizer") or {}
        model = config["model"]
        if model.get("type") != "BPE" or pre_tokenizer.get("type") != "ByteLevel":
            raise ValueError(f"{path} is not a byte-level BPE tokenizer")
        if (
            config.get("normalizer")
            or model.get("dropout")
            or pre_tokenizer.get("add_prefix_space")
            or not pre_tokenizer.get("use_regex", True)
            or not all(map(_is_within_single_word, config["added_tokens"]))
        ):
            raise ValueError(f"{path} does not encode each word on its own")
        ids = [
            *model["vocab"].values(),
            *(token["id"] for token in config["added_tokens"]),
        ]
        effective_config = {**config, "truncation": None, "padding": None}
        return cls(json.dumps(effective_config), np.min_scalar_type(max(ids)))

    def tokenizer(self) -> Tokenizer:
        """Build a tokenizer without the word cache, which is never freed and would never be hit."""
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.model._resize_cache(0)
        return tokenizer

    def pieces(self) -> pa.Table:
        """Return the vocabulary as a table of token ``id`` and ``piece`` bytes."""
        # Byte-level BPE maps each byte to a character: itself if printable, else U+0100 onward.
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        non_printable = (byte for byte in range(256) if byte not in printable)
        to_byte = dict(enumerate(non_printable, start=256))

        config = json.loads(self.definition)
        vocab = config["model"]["vocab"].items()
        pieces = {
            token_id: piece.translate(to_byte).encode("latin-1")
            for piece, token_id in vocab
        }
        pieces |= {
            token["id"]: token["content"].encode() for token in config["added_tokens"]
        }
        return pa.table(
            {"id": pa.array(list(pieces), pa.int32()), "piece": list(pieces.values())}
        )


def encode(docs: DataFrame, bpe: ByteBpe, keep_text: bool = True) -> DataFrame:
    """Tokenize the full ``text`` into an ``ids`` column, without adding special tokens.

    Null or empty text yields no ids. No key is required: duplicate rows are preserved and get the
    same result. Empty input yields empty output. Other columns pass through, except ``ids``.

    Args:
        keep_text: Pass False to drop ``text`` from the result and avoid copying it.
    """
    passthrough = Carried(docs)
    words = F.regexp_extract_all(
        null_to_empty(passthrough["text"]), F.lit(_WORD_PATTERN), 0
    )
    if not keep_text:
        passthrough = passthrough.without("text")

    word_table = _build_word_table(
        passthrough.frame.select(_task(), F.explode(words).alias("word")), bpe
    )
    task_words = word_table.select(F.explode("tasks").alias(TASK_COLUMN), "word", "ids")
    task_words = task_words.repartition(TASK_COLUMN).sortWithinPartitions(
        TASK_COLUMN, "word"
    )
    inbox = Inbox.store(task_words, new_app_temp_path(docs.sparkSession))

    chunks = split_into_chunks(
        passthrough.frame, passthrough.columns, words, _WORDS_PER_CHUNK
    ).select("*", _task())
    schema = _extend_schema(
        passthrough.frame.select(*passthrough.columns), "ids array<int>"
    )
    return passthrough.restore(
        map_batches(chunks, partial(_join_token_ids, inbox, bpe), schema), "ids"
    )


def decode(encoded: DataFrame, bpe: ByteBpe, keep_ids: bool = True) -> DataFrame:
    """Decode ``ids`` into a ``decoded`` text column, including special tokens.

    Each id is joined to its piece. The fixed-size vocabulary is broadcast, so a row's pieces stay
    in order and are concatenated without a shuffle.

    Null or empty lists decode to the empty string. Null and unknown ids are skipped, and invalid
    UTF-8 becomes U+FFFD. Duplicate rows are preserved, and empty input yields empty output. Other
    columns pass through, except one named ``decoded``.

    Args:
        keep_ids: Pass False to drop ``ids`` from the result.
    """
    passthrough = Carried(encoded)
    ids = passthrough["ids"]
    if not keep_ids:
        passthrough = passthrough.without("ids")

    # One join per chunk position is far cheaper than exploding to one row per id.
    vocab = F.broadcast(encoded.sparkSession.createDataFrame(bpe.pieces()))
    chunks = split_into_chunks(
        passthrough.frame, passthrough.columns, ids, _IDS_PER_CHUNK
    )
    piece_cols = [f"piece{i}" for i in range(_IDS_PER_CHUNK)]
    for i, name in enumerate(piece_cols):
        chunks = chunks.withColumn("id", F.get("run", i))
        chunks = chunks.join(vocab.toDF("id", name), "id", "left")

    chunk_bytes = chunks.select(
        "head", F.concat(*(F.coalesce(name, F.lit(b"")) for name in piece_cols))
    )
    schema = _extend_schema(
        passthrough.frame.select(*passthrough.columns), "decoded string"
    )
    return passthrough.restore(
        map_batches(chunk_bytes, _reassemble_texts, schema), "decoded"
    )


def _task() -> Column:
    return F.spark_partition_id().alias(TASK_COLUMN)


def _build_word_table(words: DataFrame, bpe: ByteBpe) -> DataFrame:
    """Return each distinct ``word`` with the ``tasks`` that contain it and its packed ``ids``.

    Task ids are aggregated as bitmasks, which Spark combines map-side, so even the most frequent
    word is shuffled only once per task.
    """
    bit_index = F.col(TASK_COLUMN) % _TASKS_PER_MASK
    masks = words.groupBy("word", (F.col(TASK_COLUMN) - bit_index).alias("first")).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit_index)).alias(
            "mask"
        )
    )
    set_bits = F.filter(
        F.lit(list(range(_TASKS_PER_MASK))), lambda i: F.getbit("mask", i) == 1
    )
    task_ids = F.flatten(
        F.collect_list(F.transform(set_bits, lambda i: F.col("first") + i))
    )
    by_word = masks.repartition(
        get_shuffle_partitions(words.sparkSession), "word"
    ).groupBy("word")
    distinct = by_word.agg(task_ids.alias("tasks"))
    return map_batches(
        distinct,
        partial(_encode_distinct_words, bpe),
        _extend_schema(distinct, "ids binary"),
    )


def _is_within_single_word(token: dict) -> bool:
    depends_on_context = token["lstrip"] or token["rstrip"] or token["single_word"]
    return not depends_on_context and bool(
        re.fullmatch(r"[^\w\s]\S*", token["content"])
    )


def _extend_schema(df: DataFrame, column_ddl: str) -> StructType:
    return StructType([*df.schema, *StructType.fromDDL(column_ddl)])


def _make_word_encoder(bpe: ByteBpe) -> Callable[[pa.Array], pa.Array]:
    """Return a function that encodes words to packed token ids, loading the tokenizer lazily."""
    get_tokenizer = cache(bpe.tokenizer)

    def encode_words(words: pa.Array) -> pa.Array:
        # Avoid the batch methods, which would start one thread per CPU core in every task.
        encodings = (
            get_tokenizer().encode(word, add_special_tokens=False)
            for word in words.to_pylist()
        )
        return pa.array(
            [np.array(enc.ids, bpe.id_type).tobytes() for enc in encodings], pa.binary()
        )

    return encode_words


def _encode_distinct_words(bpe: ByteBpe, batches: Batches) -> Batches:
    encode_words = _make_word_encoder(bpe)
    for batch in slice_batches(batches, "word", _ENCODE_BATCH_BYTES):
        yield batch.append_column("ids", encode_words(batch["word"]))


def _join_token_ids(inbox: Inbox, bpe: ByteBpe, batches: Batches) -> Batches:
    """Hash-join the word at each position to this task's rows of the word table."""
    encode_words = _make_word_encoder(bpe)

    @cache
    def load_word_table(task_id: int) -> tuple[pa.Array, pa.Array]:
        table = inbox.read(task_id)
        return table["word"].combine_chunks(), table["ids"].combine_chunks()

    def join_batch(batch: pa.RecordBatch) -> tuple[pa.Array, pa.Array]:
        known_words, ids = load_word_table(batch[TASK_COLUMN][0].as_py())
        words = batch["run"].flatten().dictionary_encode()
        # Use the batch as the build side, since it has fewer distinct words than the table.
        matches = pc.index_in(known_words, words.dictionary)
        row_indices = np.full(len(words.dictionary), -1)
        row_indices[matches.drop_null().to_numpy()] = pc.indices_nonzero(
            matches.is_valid()
        ).to_numpy()
        if len(missing := np.flatnonzero(row_indices < 0)):
            # Partitioning changed between scans, so encode the words that went to other tasks.
            row_indices[missing] = len(ids) + np.arange(len(missing))
            ids = pa.concat_arrays([ids, encode_words(words.dictionary.take(missing))])
        ids_by_chunk = pa.ListArray.from_arrays(
            batch["run"].offsets, ids.take(row_indices).take(words.indices)
        )
        return batch["head"], pc.binary_join(ids_by_chunk, b"")

    def unpack_ids(rows: list[bytes]) -> pa.Array:
        ids = [np.frombuffer(packed, bpe.id_type).astype(np.int32) for packed in rows]
        return pa.array(ids, pa.list_(pa.int32()))

    return reassemble_chunks(map(join_batch, batches), "ids", unpack_ids)


def _reassemble_texts(batches: Batches) -> Batches:
    def decode_utf8(rows: list[bytes]) -> pa.Array:
        return pa.array([text.decode(errors="replace") for text in rows], pa.string())

    return reassemble_chunks(
        (batch.columns for batch in batches), "decoded", decode_utf8
    )
