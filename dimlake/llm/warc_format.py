"""Serialize and parse WARC records (ISO 28500) in Zstandard frames (RFC 8878).

An archive may start with a skippable frame containing an optionally compressed dictionary. Each
record is stored in its own frame, which allows random access by offset and isolates corruption.
"""

import base64
import hashlib
import re
import struct
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from typing import BinaryIO

import zstandard

# Magic numbers for data frames, the dictionary frame, and skippable frames.
_FRAME_MAGIC = 0xFD2FB528
_DICTIONARY_MAGIC = 0x184D2A5D
_SKIPPABLE_MAGIC_RANGE = range(0x184D2A50, 0x184D2A60)
_RUN_LENGTH_BLOCK = 1

_SUPPORTED_VERSIONS = ("WARC/1.0", "WARC/1.1")
_DOUBLE_CRLF = b"\r\n\r\n"
_DATE_PATTERN = re.compile(
    r"\d{4}(-\d\d(-\d\d(T\d\d:\d\d(:\d\d(\.\d{1,9})?)?Z)?)?)?", re.ASCII
)
_HEADER_FIELD_PATTERN = re.compile(r"([\w!#$%&'*+.^`|~-]+):(.*)", re.ASCII)
_LINE_FOLD_PATTERN = re.compile(r"\r\n[ \t]+")
_DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")

# Headers required on every record, and additional headers required per record type.
_REQUIRED_HEADERS = ("warc-record-id", "warc-type", "warc-date", "content-length")
_REQUIRED_HEADERS_BY_TYPE = {
    "response": ("warc-target-uri",),
    "resource": ("warc-target-uri",),
    "request": ("warc-target-uri",),
    "revisit": ("warc-target-uri", "warc-profile"),
    "conversion": ("warc-target-uri",),
    "continuation": ("warc-target-uri",),
}


class WarcFormatError(ValueError):
    """Raised when data does not conform to the archive format."""


@dataclass
class WarcRecord:
    """One archive frame: either a valid record with lowercase header names, or an ``error``."""

    offset: int
    frame_bytes: int | None = None
    headers: dict[str, str] = field(default_factory=dict)
    payload: bytes | None = None
    error: str | None = None


def build_dictionary_frame(dictionary: bytes) -> bytes:
    """Build the leading frame for an archive whose records are compressed with ``dictionary``."""
    compressed = zstandard.ZstdCompressor(write_checksum=True).compress(dictionary)
    return struct.pack("<II", _DICTIONARY_MAGIC, len(compressed)) + compressed


def serialize_record(headers: Mapping[str, str], block: bytes) -> bytes:
    """Serialize an uncompressed record, adding the ``Content-Length`` header."""
    header_lines = (f"{name}: {value}" for name, value in headers.items())
    header_text = "\r\n".join(
        [_SUPPORTED_VERSIONS[-1], *header_lines, f"Content-Length: {len(block)}"]
    )
    return b"".join([header_text.encode(), _DOUBLE_CRLF, block, _DOUBLE_CRLF])


def read_records(stream: BinaryIO, max_record_bytes: int) -> Iterator[WarcRecord]:
    """Yield the records of an archive, keeping only one in memory at a time.

    A corrupt record yields an error record and reading continues. A corrupt dictionary or corrupt
    framing yields a final error record, since later records cannot be located or decoded.
    """
    decompressor = zstandard.ZstdDecompressor()
    offset = 0
    try:
        while magic_bytes := stream.read(4):
            magic = int.from_bytes(magic_bytes, "little")
            if magic == _FRAME_MAGIC:
                frame = _read_frame(stream, magic_bytes, max_record_bytes)
                yield _decode_frame(frame, offset, decompressor, max_record_bytes)
                offset += len(frame)
            elif magic in _SKIPPABLE_MAGIC_RANGE:
                size = int.from_bytes(_read_exactly(stream, 4), "little")
                content = _read_exactly(
                    stream, _check_size_limit(size, max_record_bytes)
                )
                if magic == _DICTIONARY_MAGIC:
                    decompressor = _make_dictionary_decompressor(
                        content, max_record_bytes
                    )
                offset += 8 + size
            else:
                raise WarcFormatError("not a Zstandard frame")
    except (WarcFormatError, zstandard.ZstdError) as exc:
        yield WarcRecord(offset, error=f"unreadable from here on: {exc}")


def parse_record(data: bytes) -> tuple[dict[str, str], bytes]:
    """Parse exactly one record into headers and payload, validating its fields, length and digests."""
    header_bytes, separator, body = data.partition(_DOUBLE_CRLF)
    version, *lines = _LINE_FOLD_PATTERN.sub(
        " ", header_bytes.decode(errors="replace")
    ).split("\r\n")
    if not separator or version not in _SUPPORTED_VERSIONS:
        raise WarcFormatError("no WARC header")
    field_matches = [_HEADER_FIELD_PATTERN.fullmatch(line) for line in lines]
    if not all(field_matches):
        raise WarcFormatError("malformed header line")
    headers = {match[1].lower(): match[2].strip(" \t") for match in field_matches}

    for name in (
        *_REQUIRED_HEADERS,
        *_REQUIRED_HEADERS_BY_TYPE.get(headers.get("warc-type"), ()),
    ):
        if not headers.get(name):
            raise WarcFormatError(f"missing header {name}")
    if not _DATE_PATTERN.fullmatch(headers["warc-date"]):
        raise WarcFormatError("malformed warc-date")
    if not re.fullmatch("[0-9]{1,18}", headers["content-length"]):
        raise WarcFormatError("malformed content-length")
    content_length = int(headers["content-length"])
    if body[content_length:] != _DOUBLE_CRLF:
        raise WarcFormatError("content-length does not match the frame")

    block = payload = body[:content_length]
    if headers.get("content-type", "").lower().startswith("application/http"):
        blank_line = re.search(rb"\r?\n\r?\n", block)
        payload = block[blank_line.end() :] if blank_line else b""
    _check_digest(headers, "warc-block-digest", block)
    is_partial = "warc-truncated" in headers or "warc-segment-number" in headers
    if headers["warc-type"] != "revisit" and not is_partial:
        _check_digest(headers, "warc-payload-digest", payload)
    return headers, payload


def _check_digest(headers: dict[str, str], header_name: str, content: bytes) -> None:
    algorithm, _, expected = headers.get(header_name, "").lower().partition(":")
    if algorithm in _DIGEST_ALGORITHMS:
        digest = hashlib.new(algorithm, content).digest()
        if expected == digest.hex():
            return
        if expected.rstrip("=") != base64.b32encode(digest).decode().lower().rstrip(
            "="
        ):
            raise WarcFormatError(f"{header_name} does not match")


def _decode_frame(
    frame: bytes, offset: int, decompressor: zstandard.ZstdDecompressor, max_bytes: int
) -> WarcRecord:
    try:
        return WarcRecord(
            offset,
            len(frame),
            *parse_record(_decompress(frame, decompressor, max_bytes)),
        )
    except (WarcFormatError, zstandard.ZstdError) as exc:
        return WarcRecord(offset, len(frame), error=str(exc))


def _read_frame(stream: BinaryIO, magic_bytes: bytes, max_bytes: int) -> bytes:
    """Read a complete frame by scanning its block headers, without decompressing it."""
    frame = bytearray(magic_bytes + _read_exactly(stream, 1))
    frame += _read_exactly(stream, zstandard.frame_header_size(frame) - len(frame))
    has_checksum = zstandard.get_frame_parameters(frame).has_checksum
    is_last = False
    while not is_last:
        frame += _read_exactly(stream, 3)
        header = int.from_bytes(frame[-3:], "little")
        is_last = header & 1
        block_type = header >> 1 & 3
        block_size = header >> 3
        frame += _read_exactly(
            stream, 1 if block_type == _RUN_LENGTH_BLOCK else block_size
        )
        _check_size_limit(len(frame), max_bytes)
    return bytes(frame + _read_exactly(stream, 4 * has_checksum))


def _make_dictionary_decompressor(
    dictionary: bytes, max_bytes: int
) -> zstandard.ZstdDecompressor:
    if int.from_bytes(dictionary[:4], "little") == _FRAME_MAGIC:
        dictionary = _decompress(dictionary, zstandard.ZstdDecompressor(), max_bytes)
    return zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(dictionary))


def _decompress(
    frame: bytes, decompressor: zstandard.ZstdDecompressor, max_bytes: int
) -> bytes:
    _check_size_limit(zstandard.frame_content_size(frame), max_bytes)
    return decompressor.decompress(frame, max_output_size=max_bytes)


def _check_size_limit(size: int, max_bytes: int) -> int:
    if size > max_bytes:
        raise WarcFormatError(f"larger than {max_bytes} bytes")
    return size


def _read_exactly(stream: BinaryIO, size: int) -> bytes:
    data = stream.read(size)
    if len(data) < size:
        raise WarcFormatError("the archive is cut off")
    return data
