"""Encode and decode WARC records (ISO 28500) in Zstandard archives (IIPC warc-zstd proposal).

An archive may start with a skippable frame containing a compression dictionary. Each record is
a separate frame, so it can be read independently and corruption doesn't affect other records.
"""

import base64
import hashlib
import re
import struct
from collections.abc import Iterator, Mapping, Sequence
from contextlib import suppress
from datetime import UTC, datetime
from typing import BinaryIO

import zstandard

_DICTIONARY_FRAME_MAGIC = 0x184D2A5D
_SKIPPABLE_FRAME_MAGICS = range(0x184D2A50, 0x184D2A60)
_RUN_LENGTH_BLOCK = 1
_DICTIONARY_BYTES = 64 * 2**10
_MAX_DICTIONARY_BYTES = 64 * 2**20
_SCAN_BYTES = 2**16

_SUPPORTED_VERSIONS = ("WARC/1.0", "WARC/1.1")
_REQUIRED_HEADERS = ("warc-type", "warc-record-id", "warc-date", "content-length")
_TYPES_REQUIRING_TARGET_URI = (
    "response",
    "resource",
    "request",
    "revisit",
    "conversion",
    "continuation",
)
_BLANK_LINE = b"\r\n\r\n"
_HEADER_FIELD = re.compile(r"([\w!#$%&'*+.^`|~-]+):(.*)", re.ASCII)
_HTTP_STATUS = re.compile(rb"HTTP/\S+ (\d{3})\b")
_HTTP_LENGTH = re.compile(rb"\ncontent-length: *(\d{1,18})\b", re.IGNORECASE)


class CorruptRecordError(ValueError):
    """Raised when a frame or the record it contains is malformed."""


def sha1_base32(data: bytes) -> str:
    """Return the base32-encoded SHA-1 digest, as used in web archives."""
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def format_record(headers: Mapping[str, str], block: bytes) -> bytes:
    """Serialize a WARC record, adding the block's length and digest to the headers."""
    block_headers = {
        "WARC-Block-Digest": f"sha1:{sha1_base32(block)}",
        "Content-Length": len(block),
    }
    lines = [
        _SUPPORTED_VERSIONS[-1],
        *(f"{name}: {value}" for name, value in (headers | block_headers).items()),
    ]
    return _BLANK_LINE.join(["\r\n".join(lines).encode(), block, b""])


def start_archive(
    stream: BinaryIO, samples: Sequence[bytes]
) -> zstandard.ZstdCompressor:
    """Write a dictionary trained on the sample records, and return the frame compressor.

    If there are too few samples to train on, the archive has no dictionary.
    """
    dictionary = None
    dict_size = min(_DICTIONARY_BYTES, sum(map(len, samples)) // 10)
    with suppress(zstandard.ZstdError):
        dictionary = zstandard.train_dictionary(
            dict_size, list(samples), k=200, d=8, steps=1
        )
        compressed = zstandard.compress(dictionary.as_bytes())
        stream.write(
            struct.pack("<II", _DICTIONARY_FRAME_MAGIC, len(compressed)) + compressed
        )
    return zstandard.ZstdCompressor(dict_data=dictionary, write_checksum=True)


def read_archive(stream: BinaryIO, max_record_bytes: int) -> Iterator[dict]:
    """Yield parsed records from a seekable stream, with each frame's ``offset`` and ``length``.

    A corrupt frame yields an ``error`` instead, and reading resumes at the next frame.
    """
    decompressor = zstandard.ZstdDecompressor()
    stream_size = stream.seek(0, 2)
    offset = stream.seek(0)
    while offset < stream_size:
        try:
            magic = _read_uint(stream, 4)
            if magic in _SKIPPABLE_FRAME_MAGICS:
                record, length = None, _read_uint(stream, 4)
                if magic == _DICTIONARY_FRAME_MAGIC and offset == 0:
                    decompressor = _load_dictionary_decompressor(stream, length)
                elif stream.seek(length, 1) > stream_size:
                    raise CorruptRecordError("the archive ends inside a frame")
            else:
                stream.seek(offset)
                frame = _read_frame(stream, max_record_bytes)
                record = _try_parse_record(
                    _decompress(decompressor, frame, max_record_bytes)
                )
        except (CorruptRecordError, zstandard.ZstdError) as error:
            record = {"error": str(error)}
            stream.seek(_find_next_frame(stream, offset + 1, stream_size))
        end = stream.tell()
        if record:
            yield record | {"offset": offset, "length": end - offset}
        offset = end


def parse_record(record: bytes) -> dict:
    """Validate a record's headers, lengths and digests, and return its fields and payload."""
    raw_headers, separator, body = record.partition(_BLANK_LINE)
    version, *lines = re.sub(
        r"\r\n[ \t]+", " ", raw_headers.decode(errors="replace")
    ).split("\r\n")
    if version not in _SUPPORTED_VERSIONS or not separator:
        raise CorruptRecordError("the frame doesn't begin with a WARC header")
    matches = list(map(_HEADER_FIELD.fullmatch, lines))
    if not all(matches):
        raise CorruptRecordError("a header line is no field")
    headers = {match[1].lower(): match[2].strip() for match in matches}
    record_type = headers.get("warc-type")
    required = _REQUIRED_HEADERS + ("warc-target-uri",) * (
        record_type in _TYPES_REQUIRING_TARGET_URI
    )
    if missing := [name for name in required if not headers.get(name)]:
        raise CorruptRecordError(f"the header lacks {', '.join(missing)}")
    block = body.removesuffix(_BLANK_LINE)
    content_length = headers["content-length"]
    if len(block) == len(body) or content_length.lstrip("0") != str(len(block)).lstrip(
        "0"
    ):
        raise CorruptRecordError("the block doesn't end where Content-Length says")
    _check_digest(headers, "warc-block-digest", block)

    http_headers, payload = b"", block
    if headers.get("content-type", "").startswith("application/http"):
        http_headers, _, payload = block.partition(_BLANK_LINE)
    status_match = _HTTP_STATUS.match(http_headers)
    return _payload_columns(headers, http_headers, payload) | {
        "record_type": record_type,
        "record_id": _parse_uri(headers, "warc-record-id"),
        "target_uri": _parse_uri(headers, "warc-target-uri"),
        "refers_to": _parse_uri(headers, "warc-refers-to"),
        "date": _parse_date(headers["warc-date"]),
        "http_status": int(status_match[1]) if status_match else None,
    }


def _try_parse_record(record: bytes) -> dict:
    """Parse a record, returning an ``error`` entry if it is malformed.

    The frame itself is intact, so the caller doesn't need to scan for the next one.
    """
    try:
        return parse_record(record)
    except CorruptRecordError as error:
        return {"error": str(error)}


def _payload_columns(
    headers: Mapping[str, str], http_headers: bytes, payload: bytes
) -> dict:
    if headers["warc-type"] == "revisit":
        algorithm, _, digest = headers.get("warc-payload-digest", "").partition(":")
        length_match = _HTTP_LENGTH.search(http_headers)
        return {
            "payload_bytes": int(length_match[1]) if length_match else None,
            "payload_digest": digest.upper() if algorithm.lower() == "sha1" else None,
        }
    if "warc-truncated" not in headers:
        _check_digest(headers, "warc-payload-digest", payload)
    digest = sha1_base32(payload)
    return {"payload": payload, "payload_bytes": len(payload), "payload_digest": digest}


def _check_digest(headers: Mapping[str, str], name: str, data: bytes) -> None:
    algorithm, _, expected = headers.get(name, "").lower().partition(":")
    if algorithm in ("md5", "sha1", "sha256", "sha512"):
        digest = hashlib.new(algorithm, data).digest()
        encodings = (
            digest.hex(),
            base64.b32encode(digest).decode().lower().rstrip("="),
        )
        if expected.rstrip("=") not in encodings:
            raise CorruptRecordError(f"{name} doesn't match")


def _parse_uri(headers: Mapping[str, str], name: str) -> str | None:
    return (
        headers[name].removeprefix("<").removesuffix(">") if name in headers else None
    )


def _parse_date(text: str) -> datetime:
    try:
        date = datetime.fromisoformat(text)
        return date.astimezone(UTC) if date.tzinfo else date.replace(tzinfo=UTC)
    except (ValueError, OverflowError):
        raise CorruptRecordError("warc-date is no date") from None


def _load_dictionary_decompressor(
    stream: BinaryIO, length: int
) -> zstandard.ZstdDecompressor:
    if length > _MAX_DICTIONARY_BYTES:
        raise CorruptRecordError("the dictionary is too large")
    dict_data = _read_exactly(stream, length)
    if dict_data.startswith(zstandard.FRAME_HEADER):
        dict_data = _decompress(
            zstandard.ZstdDecompressor(), dict_data, _MAX_DICTIONARY_BYTES
        )
    return zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(dict_data))


def _read_frame(stream: BinaryIO, max_bytes: int) -> bytes:
    """Read one frame, using its block headers (RFC 8878) to find the end without decompressing."""
    frame = bytearray(_read_exactly(stream, 5))
    if not frame.startswith(zstandard.FRAME_HEADER):
        raise CorruptRecordError("no Zstandard frame begins here")
    frame += _read_exactly(
        stream, zstandard.frame_header_size(bytes(frame)) - len(frame)
    )
    has_checksum = zstandard.get_frame_parameters(bytes(frame)).has_checksum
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
        if len(frame) > 2 * max_bytes:
            raise CorruptRecordError(f"the record is larger than {max_bytes} bytes")
    return bytes(frame + _read_exactly(stream, 4 * has_checksum))


def _decompress(
    decompressor: zstandard.ZstdDecompressor, frame: bytes, max_bytes: int
) -> bytes:
    if zstandard.frame_content_size(frame) > max_bytes:
        raise CorruptRecordError(f"the record is larger than {max_bytes} bytes")
    return decompressor.decompress(frame, max_output_size=max_bytes)


def _find_next_frame(stream: BinaryIO, start: int, stream_size: int) -> int:
    for offset in range(start, stream_size, _SCAN_BYTES):
        stream.seek(offset)
        index = stream.read(_SCAN_BYTES + 3).find(zstandard.FRAME_HEADER)
        if index >= 0:
            return offset + index
    return stream_size


def _read_uint(stream: BinaryIO, size: int) -> int:
    return int.from_bytes(_read_exactly(stream, size), "little")


def _read_exactly(stream: BinaryIO, size: int) -> bytes:
    data = stream.read(size)
    if len(data) < size:
        raise CorruptRecordError("the archive ends inside a frame")
    return data
