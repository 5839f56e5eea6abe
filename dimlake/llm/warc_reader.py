"""Read Zstandard-compressed WARC archives into a DataFrame."""

import hashlib
import io
from collections.abc import Iterator, Sequence
from functools import partial
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from dimlake.llm.columns import Carried
from dimlake.llm.inbox import resolve_filesystem
from dimlake.llm.warc_format import WarcFormatError, WarcRecord, read_records
from dimlake.operators.joins import lookup_join

# Output columns mapped to the WARC headers they are copied from.
_HEADER_COLUMNS = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "url": "warc-target-uri",
    "refers_to": "warc-refers-to",
}
_RECORD_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "offset": pa.int64(),
        "frame_bytes": pa.int64(),
        **dict.fromkeys(_HEADER_COLUMNS, pa.string()),
        "headers": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "error": pa.string(),
    }
)
_BATCH_BYTES = 8 << 20
_ROW_BYTES = 1024


def read_archives(
    spark: SparkSession,
    path: str,
    *,
    strict: bool = True,
    with_content: bool = True,
    max_record_bytes: int = 256 << 20,
    stream_above: int = 32 << 20,
) -> DataFrame:
    """Read ``*.warc.zst`` files recursively from ``path``, returning one row per record.

    Columns: ``archive``, ``offset`` and ``frame_bytes`` locate the record. ``record_id``,
    ``record_type``, ``url`` and ``refers_to`` come from its ``headers``. ``payload`` is the content
    block without HTTP headers; ``payload_bytes`` is its size and ``payload_digest`` its hex SHA-256.
    Revisit records have an empty payload until resolved with :func:`resolve_revisits`.

    An empty directory or file produces no rows. Records are not deduplicated.

    Args:
        strict: Fail on a corrupt record. If False, emit a row with its location and an ``error``.
        with_content: If False, omit ``headers`` and ``payload``; both are still validated.
        max_record_bytes: Larger records are treated as corrupt, which bounds task memory.
        stream_above: Spark loads files up to this size in full, from any file system it supports.
            Tasks stream larger files through Arrow's file systems.
    """
    options = {"pathGlobFilter": "*.warc.zst", "recursiveFileLookup": True}
    files = spark.read.format("binaryFile").options(**options).load(path)
    is_small = F.col("length") <= stream_above
    archives = files.where(is_small).select("path", "content")
    archives = archives.unionByName(
        files.where(~is_small).select("path"), allowMissingColumns=True
    )

    excluded_cols = () if with_content else ("headers", "payload")
    schema = pa.schema(
        field for field in _RECORD_SCHEMA if field.name not in excluded_cols
    )
    decode = partial(_decode_archives, schema, strict, max_record_bytes)
    return archives.mapInArrow(decode, from_arrow_schema(schema))


def resolve_revisits(records: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Populate each revisit's ``columns`` from the referenced record, or with nulls if it is missing.

    ``records`` is scanned several times, so materialize it first.
    """
    carried = Carried(records)
    is_revisit = carried["record_type"].eqNullSafe("revisit")
    non_revisits = carried.frame.where(~is_revisit).withColumns(
        {name: carried[name] for name in columns}
    )
    originals = non_revisits.select(carried["record_id"].alias("_original"), *columns)
    revisits = carried.frame.where(is_revisit).withColumn(
        "_original", carried["refers_to"]
    )
    resolved = lookup_join(
        revisits, originals.dropDuplicates(["_original"]), ["_original"]
    )
    return carried.restore(
        non_revisits.unionByName(resolved.drop("_original")), *columns
    )


def _decode_archives(
    schema: pa.Schema, strict: bool, limit: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for archive_path, record in _iter_records(batches, limit):
        if record.error and strict:
            raise WarcFormatError(
                f"{archive_path} at byte {record.offset}: {record.error}"
            )
        rows.append(_record_to_row(archive_path, record))
        buffered_bytes += _ROW_BYTES + len(record.payload or b"")
        if buffered_bytes >= _BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(rows, schema)
            rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, schema)


def _iter_records(
    batches: Iterator[pa.RecordBatch], limit: int
) -> Iterator[tuple[str, WarcRecord]]:
    for batch in batches:
        for archive_path, content in zip(batch["path"].to_pylist(), batch["content"]):
            with _open_archive(archive_path, content) as stream:
                for record in read_records(stream, limit):
                    yield archive_path, record


def _open_archive(archive_path: str, content: pa.BinaryScalar) -> BinaryIO:
    if content.is_valid:
        return io.BytesIO(content.as_py())
    filesystem, path = resolve_filesystem(archive_path)
    return filesystem.open_input_stream(path, compression=None, buffer_size=1 << 20)


def _record_to_row(archive_path: str, record: WarcRecord) -> dict:
    row = {
        column: record.headers.get(header) for column, header in _HEADER_COLUMNS.items()
    }
    if record.payload is not None:
        row["payload_bytes"] = len(record.payload)
        row["payload_digest"] = hashlib.sha256(record.payload).hexdigest()
    return {"archive": archive_path, **vars(record), **row}
