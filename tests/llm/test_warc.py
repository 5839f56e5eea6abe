"""Tests for WARC reading and writing. All archives, including corrupt ones, are synthetic."""

import base64
import hashlib
import io
import struct
from collections import Counter

import pytest
import zstandard
from pyspark.sql import functions as F

from dimlake.llm.queries import archive_round_trip
from dimlake.llm.warc_format import (
    WarcFormatError,
    build_dictionary_frame,
    parse_record,
    read_records,
    serialize_record,
)
from dimlake.llm.warc_reader import read_archives, resolve_revisits
from dimlake.llm.warc_writer import extract_page_id, write_archives
from tests.llm.support import prose, run_reference_sql
from tests.support import assert_same_table, to_multiset, frame, values

PAGES_SCHEMA = "page_id long, url string, html string"
HEADERS = {
    "WARC-Type": "resource",
    "WARC-Record-ID": "<urn:test:1>",
    "WARC-Date": "2024-01-02T03:04:05Z",
    "WARC-Target-URI": "http://example.com/",
}
BLOCKS = [prose(60, seed).encode() for seed in range(200)]
DICTIONARY = zstandard.train_dictionary(
    4096, [serialize_record(HEADERS, block) for block in BLOCKS]
)


def compress_record(block, **options):
    compressor = zstandard.ZstdCompressor(write_checksum=True, **options)
    return compressor.compress(serialize_record(HEADERS, block))


def read(*parts, limit=1 << 24):
    return list(read_records(io.BytesIO(b"".join(parts)), limit))


@pytest.mark.parametrize("packed", [True, False])
def test_reads_compressed_and_uncompressed_dictionary_frames(packed):
    dict_bytes = DICTIONARY.as_bytes()
    uncompressed_frame = (
        b"\x5d\x2a\x4d\x18" + struct.pack("<I", len(dict_bytes)) + dict_bytes
    )
    dict_frame = build_dictionary_frame(dict_bytes) if packed else uncompressed_frame
    frames = [compress_record(block, dict_data=DICTIONARY) for block in BLOCKS[:3]]
    records = read(dict_frame, *frames)
    assert [record.payload for record in records] == BLOCKS[:3]
    assert (records[1].offset, records[1].frame_bytes) == (
        len(dict_frame + frames[0]),
        len(frames[1]),
    )
    assert all(record.error for record in read(*frames))


def test_skips_extension_frames_and_reads_all_block_types():
    blocks = [b"", b"a" * 500_000, hashlib.shake_128().digest(300_000), BLOCKS[0]]
    extension = struct.pack("<II", 0x184D2A50, 3) + b"abc"
    records = read(
        *(
            extension + compress_record(block, write_content_size=False)
            for block in blocks
        )
    )
    assert [record.payload for record in records] == blocks


def test_corrupt_frame_does_not_affect_other_records():
    corrupt_frame = bytearray(compress_record(BLOCKS[1]))
    corrupt_frame[-9] ^= 0xFF
    records = read(
        compress_record(BLOCKS[0]), corrupt_frame, compress_record(BLOCKS[2])
    )
    assert [record.payload for record in records] == [BLOCKS[0], None, BLOCKS[2]]


@pytest.mark.parametrize(
    ("tail", "error"),
    [
        (compress_record(BLOCKS[1])[:-7], "cut off"),
        (b"plain text", "not a Zstandard frame"),
        (compress_record(b"a" * 50_000), "larger than"),
    ],
)
def test_reports_invalid_trailing_data_after_valid_records(tail, error):
    valid, invalid = read(compress_record(BLOCKS[0]), tail, limit=10_000)
    assert valid.payload == BLOCKS[0] and error in invalid.error


@pytest.mark.parametrize(
    ("old", "new", "error"),
    [
        (b"WARC/1.1", b"HTTP/1.1", "no WARC header"),
        (b"Length: 4", b"Length: 3", "does not match the frame"),
        (b"Length: 4", b"Length: 5", "does not match the frame"),
        (b"Length: 4", b"Length: -4", "malformed content-length"),
        (b"body\r\n\r\n", b"body\r\n\r\nWARC/1.1", "does not match the frame"),
        (b"WARC-Record-ID", b"Other", "missing header warc-record-id"),
        (b"WARC-Target-URI", b"Other", "missing header warc-target-uri"),
        (b"WARC-Type:", b"WARC Type", "malformed header line"),
        (b"2024-01-02", b"yesterday", "malformed warc-date"),
        (
            b"Content-",
            b"WARC-Block-Digest: md5:00\r\nContent-",
            "digest does not match",
        ),
    ],
)
def test_headers_and_lengths_are_validated(old, new, error):
    with pytest.raises(WarcFormatError, match=error):
        parse_record(serialize_record(HEADERS, b"body").replace(old, new))


def test_folded_headers_and_base32_digests_are_accepted():
    digest = base64.b32encode(hashlib.sha1(b"body").digest()).decode()
    extra_headers = {"WARC-Payload-Digest": f"sha1:{digest}", "Note": "one\r\n\ttwo"}
    headers, payload = parse_record(serialize_record(HEADERS | extra_headers, b"body"))
    assert (headers["note"], payload) == ("one two", b"body")


def test_edge_case_pages_round_trip(spark, tmp_path, either_join):
    duplicate_html = "é" * 50
    warc_like_html = "\r\n\r\nWARC/1.1\r\n\r\n" + prose(200_000, 1)
    rows = [
        (3, "http://a/", duplicate_html),
        (-1, "http://a/b c\r\nX: y", duplicate_html),
        (-1, "", duplicate_html),
        (None, None, duplicate_html),
        (4, "u", "x" * 99),
        (5, "u", "x" * 99),
        (6, "u", None),
        (7, "u", warc_like_html),
    ]
    pages = frame(spark, PAGES_SCHEMA, rows).withColumns(
        {"payload": F.lit(1), "digest": F.lit(2)}
    )
    write_archives(pages.repartition(2), str(tmp_path))
    records = resolve_revisits(read_archives(spark, str(tmp_path)), ["payload"])
    actual = to_multiset(
        records, extract_page_id("record_id"), extract_page_id("refers_to"), "payload"
    )
    assert actual == Counter(
        (page_id, -1 if page_id in (3, None) else None, (html or "").encode())
        for page_id, _, html in rows
    )
    assert {"about:blank", "http://a/b%20c%0D%0AX:%20y"} < set(values(records, "url"))


def test_archives_roll_over_and_streamed_reads_match_in_memory_reads(spark, tmp_path):
    rows = [(i, f"http://example.com/{i}", prose(80, i)) for i in range(300)]
    write_archives(
        frame(spark, PAGES_SCHEMA, rows).coalesce(1),
        str(tmp_path),
        archive_bytes=30_000,
    )
    archives = list(tmp_path.glob("*.warc.zst"))
    assert len(archives) > 2
    assert all(file.read_bytes().startswith(b"\x5d\x2a\x4d\x18") for file in archives)

    (tmp_path / ".left-by-a-lost-task.warc.zst").write_bytes(archives[0].read_bytes())
    for threshold in (0, 1 << 20):
        records = read_archives(spark, str(tmp_path), stream_above=threshold)
        assert to_multiset(records, "url", "payload") == Counter(
            (url, html.encode()) for _, url, html in rows
        )
    with pytest.raises(FileExistsError):
        write_archives(frame(spark, PAGES_SCHEMA, rows), str(tmp_path))


def test_corruption_raises_in_strict_mode_and_is_reported_in_permissive_mode(
    spark, tmp_path
):
    (tmp_path / "a.warc.zst").write_bytes(compress_record(b"good") + b"junk")
    (tmp_path / "empty.warc.zst").write_bytes(b"")
    permissive_df = read_archives(spark, str(tmp_path), strict=False)
    assert to_multiset(permissive_df, "payload", F.isnull("error")) == Counter(
        [(b"good", True), (None, False)]
    )
    with pytest.raises(Exception, match="a.warc.zst at byte"):
        read_archives(spark, str(tmp_path)).collect()


def test_empty_table_round_trips(spark, tmp_path):
    write_archives(frame(spark, PAGES_SCHEMA, []), str(tmp_path / "new"))
    assert read_archives(spark, str(tmp_path / "new")).count() == 0


def test_query_matches_reference_sql(spark, corpus_dir, tmp_path):
    pages = spark.read.parquet(f"{corpus_dir}/pages.parquet")
    duplicates = pages.where("page_id % 3 = 0").withColumn(
        "page_id", 1000 - F.col("page_id")
    )
    pages.union(duplicates).toPandas().to_parquet(tmp_path / "pages.parquet")
    expected = run_reference_sql(tmp_path, "pages", "archive_round_trip")
    assert "revisit" in expected["record_type"].to_pylist()
    assert_same_table(archive_round_trip(spark, str(tmp_path)), expected)
