"""Write web pages to Zstandard-compressed WARC archives, deduplicating payloads."""

import re
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone
from functools import partial
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from dimlake.filesystem import FileSystem
from dimlake.llm.batches import slice_batches
from dimlake.llm.columns import only, null_to_empty
from dimlake.llm.inbox import resolve_filesystem
from dimlake.llm.warc_format import build_dictionary_frame, serialize_record
from dimlake.operators.joins import lookup_join
from dimlake.workspace import Scratch

# Standard WARC profile for a revisit whose payload is identical to an earlier record's.
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_INVALID_HEADER_CHAR_PATTERN = re.compile(r"[\x00-\x20\x7f]")

_DICTIONARY_BYTES = 32 << 10
_TRAINING_BYTES = 1 << 20
_SLICE_BYTES = 4 << 20


def write_archives(
    pages: DataFrame,
    folder: str,
    *,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 100,
    archive_bytes: int = 1 << 30,
) -> None:
    """Write one record per (``page_id``, ``url``, ``html``) row to a new or empty directory.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest
    id is written as a response and the rest as revisits that refer to it. Tasks write hidden staging
    files of up to roughly ``archive_bytes``. Only files from successful task attempts are committed,
    so losing an executor does not duplicate records.

    Null html is written as an empty payload. A null or empty URL is stored as ``about:blank``, and
    spaces and control characters are percent-encoded. Null ids sort last. Duplicate rows each get a
    record, empty input produces an empty directory, and other columns are ignored.
    """
    spark = pages.sparkSession
    filesystem = FileSystem(spark, folder)
    if filesystem.names(folder):
        raise FileExistsError(f"{folder} is not empty")
    filesystem.make_folder(folder)
    folder = filesystem.qualified(folder)
    captured_at_utc = (captured_at or datetime.now()).astimezone(timezone.utc)

    write_partition = partial(
        _write_files, folder, f"{captured_at_utc:%Y-%m-%dT%H:%M:%SZ}", archive_bytes
    )
    with Scratch(spark) as scratch:
        records = _build_records(pages, min_revisit_bytes, scratch)
        staged_files = scratch.materialize(
            records.mapInArrow(write_partition, "name string")
        )
        staged_files.foreachPartition(partial(_commit_files, folder))


def extract_page_id(record_id: Column | str) -> Column:
    """Extract the page id from a record id generated by :func:`write_archives`."""
    return F.regexp_extract(record_id, r"^<urn:page:(-?\d+):", 1).try_cast("long")


def _format_record_id(page_id_col: str) -> Column:
    return F.format_string("<urn:page:%s:%.16s>", page_id_col, "digest")


def _build_records(
    pages: DataFrame, min_revisit_bytes: int, scratch: Scratch
) -> DataFrame:
    payload = null_to_empty("html").cast("binary")
    hashed_pages = only(pages, "page_id", "url", "html").select(
        "page_id",
        "url",
        payload.alias("payload"),
        F.length(payload).alias("size"),
        F.sha2(payload, 256).alias("digest"),
    )
    duplicate_digests = scratch.materialize(
        hashed_pages.filter(F.col("size") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.min("page_id").alias("first_id"), F.count("*").alias("n"))
        .filter(F.col("n") > 1)
        .drop("n")
    )
    first_id = F.col("first_id")
    is_revisit = first_id.isNotNull() & ~first_id.eqNullSafe(F.col("page_id"))
    return lookup_join(hashed_pages, duplicate_digests, ["digest"]).select(
        _format_record_id("page_id").alias("record_id"),
        F.when(is_revisit, _format_record_id("first_id")).alias("refers_to"),
        F.when(~is_revisit, F.col("payload")).alias("payload"),
        "url",
        "size",
        "digest",
    )


def _write_files(
    folder: str, date: str, archive_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, path = resolve_filesystem(folder)
    slices = slice_batches(batches, "payload", _SLICE_BYTES)
    records = (_record(row, date) for batch in slices for row in batch.to_pylist())
    samples = list(_take_bytes(records, _TRAINING_BYTES))
    if not samples:
        return
    dictionary = _train_dictionary(samples)
    compressor = zstandard.ZstdCompressor(dict_data=dictionary, write_checksum=True)

    frames = map(compressor.compress, chain(samples, records))
    for first_frame in frames:
        filename = f"pages-{uuid.uuid4().hex}.warc.zst"
        with filesystem.open_output_stream(
            f"{path}/.{filename}", None, buffer_size=1 << 20
        ) as archive:
            if dictionary is not None:
                archive.write(build_dictionary_frame(dictionary.as_bytes()))
            archive.writelines(_take_bytes(chain([first_frame], frames), archive_bytes))
        yield pa.record_batch({"name": [filename]})


def _commit_files(folder: str, written: Iterator[Row]) -> None:
    filesystem, path = resolve_filesystem(folder)
    for (filename,) in written:
        if filesystem.get_file_info(f"{path}/{filename}").type == fs.FileType.NotFound:
            filesystem.move(f"{path}/.{filename}", f"{path}/{filename}")


def _record(row: dict, date: str) -> bytes:
    url = _INVALID_HEADER_CHAR_PATTERN.sub(
        lambda match: quote(match[0]), row["url"] or "about:blank"
    )
    headers = {
        "WARC-Type": "revisit" if row["refers_to"] else "response",
        "WARC-Record-ID": row["record_id"],
        "WARC-Date": date,
        "WARC-Target-URI": url,
        "WARC-Payload-Digest": f"sha256:{row['digest']}",
        "Content-Type": "application/http; msgtype=response",
    }
    if row["refers_to"]:
        headers |= {
            "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
            "WARC-Refers-To": row["refers_to"],
        }
    return serialize_record(
        headers, _HTTP_HEADER_TEMPLATE % row["size"] + (row["payload"] or b"")
    )


def _train_dictionary(samples: list[bytes]) -> zstandard.ZstdCompressionDict | None:
    """Train the archive's optional compression dictionary, or return None if there are too few samples."""
    try:
        return zstandard.train_dictionary(_DICTIONARY_BYTES, samples, k=256, d=8, f=16)
    except zstandard.ZstdError:
        return None


def _take_bytes(chunks: Iterator[bytes], byte_budget: int) -> Iterator[bytes]:
    """Yield chunks until their total size reaches or exceeds ``byte_budget``."""
    for chunk in chunks:
        yield chunk
        byte_budget -= len(chunk)
        if byte_budget <= 0:
            return
