"""Tests for WARC round trips, hand-built archives and corrupt record handling."""

import io
import struct
from datetime import UTC, datetime
from pathlib import Path

import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, timestamp_seconds, unix_seconds

from cupel.errors import MissingInputError
from cupel.llm.warc import parse_page_id, read_archives, write_archives
from cupel.llm.warc_format import read_archive, sha1_base32
from cupel.sources.tables import create_dataframe
from tests.llm.corpora import generate_text, with_clashing_columns
from tests.support import assert_rows

RECORD = (
    b"WARC/1.0\r\nwarc-type: resource\r\nWARC-Record-ID: <urn:uuid:1>\r\n"
    b"WARC-Date: 2024-05-06T07:08:09Z\r\nWARC-Target-URI:\r\n <http://example.org/>\r\n"
    b"WARC-Block-Digest: sha1:VL2MMHO4YXUKFWV63YHTWSBM3GXKSQ2N\r\n"
    b"Content-Length: 5\r\n\r\nhello\r\n\r\n"
)


def make_pages_df(spark, rows):
    return with_clashing_columns(
        create_dataframe(spark, rows, "page_id bigint, url string, html string")
    )


def make_zstd_frame(record: bytes, **options) -> bytes:
    return zstandard.ZstdCompressor(write_checksum=True, **options).compress(record)


def make_skippable_frame(magic: int, content: bytes) -> bytes:
    return struct.pack("<II", magic, len(content)) + content


def read(archive: bytes) -> list[dict]:
    return list(read_archive(io.BytesIO(archive), 10_000))


def test_edge_case_pages_round_trip(spark, tmp_path, as_if_large):
    edge_case_html = "é\r\n\r\nWARC/1.1\r\n\r\n\0"
    long_html = generate_text(1, 100_000) + " " * 300_000
    rows = [
        (3, "http://a.example/ä b\r\nWARC-Type: x", edge_case_html),
        (-1, "http://b.example/", edge_case_html),
        (-1, "http://b.example/", edge_case_html),
        (None, "", edge_case_html),
        (5, None, None),
        (6, "http://c.example/", ""),
        (7, "http://d.example/", long_html),
    ]
    archive_dir = str(tmp_path / "a folder")
    write_archives(
        make_pages_df(spark, rows), archive_dir, fetched_at=timestamp_seconds("page_id")
    )
    records_df = read_archives(spark, archive_dir)
    assert_rows(
        records_df.select(
            parse_page_id("record_id"),
            "target_uri",
            parse_page_id("refers_to"),
            "payload",
        ),
        [
            (3, "http://a.example/%C3%A4%20b%0D%0AWARC-Type:%20x", -1, None),
            (-1, "http://b.example/", None, edge_case_html.encode()),
            (-1, "http://b.example/", None, edge_case_html.encode()),
            (None, "about:blank", None, edge_case_html.encode()),
            (5, "about:blank", None, b""),
            (6, "http://c.example/", 5, None),
            (7, "http://d.example/", None, long_html.encode()),
        ],
    )
    revisits_df = records_df.filter("record_type = 'revisit'")
    assert_rows(
        revisits_df.select(
            unix_seconds("date"), "http_status", "payload_bytes", "payload_digest"
        ),
        [
            (3, 200, 19, sha1_base32(edge_case_html.encode())),
            (6, 200, 0, sha1_base32(b"")),
        ],
    )


def test_archives_roll_over_and_frames_decompress_independently(spark, tmp_path):
    rows = [
        (n, f"http://example.org/{n}", generate_text(n, 300) if n % 3 else "tiny")
        for n in range(600)
    ]
    manifest = write_archives(
        make_pages_df(spark, rows).coalesce(1),
        str(tmp_path),
        revisit_from_bytes=5,
        archive_bytes=200_000,
    ).collect()
    assert len(manifest) > 1 and sum(archive.records for archive in manifest) == 600
    records = (
        read_archives(spark, str(tmp_path))
        .filter(col("path") == manifest[0].path)
        .collect()
    )
    content = Path(manifest[0].path.removeprefix("file:")).read_bytes()
    magic, size = struct.unpack_from("<II", content)
    dictionary = zstandard.ZstdCompressionDict(
        zstandard.decompress(content[8 : 8 + size])
    )
    assert (magic, len(content), len(records)) == (
        0x184D2A5D,
        manifest[0].bytes,
        manifest[0].records,
    )
    for record in records:
        frame = content[record.offset : record.offset + record.length]
        decompressed = zstandard.ZstdDecompressor(dictionary).decompress(frame)
        assert record.record_type == "response" and decompressed.endswith(
            record.payload + b"\r\n\r\n"
        )


@pytest.mark.parametrize("pack", [bytes, zstandard.compress])
def test_reads_raw_or_compressed_dictionary_and_skips_extension_frames(pack):
    samples = [RECORD + generate_text(n, 9).encode() for n in range(99)]
    dictionary = zstandard.train_dictionary(2000, samples)
    sized_frame, unsized_frame = (
        make_zstd_frame(RECORD, dict_data=dictionary, write_content_size=x)
        for x in (1, 0)
    )
    dictionary_frame = make_skippable_frame(0x184D2A5D, pack(dictionary.as_bytes()))
    records = read(
        dictionary_frame
        + sized_frame
        + make_skippable_frame(0x184D2A50, b"notes")
        + unsized_frame
    )
    expected = (
        "http://example.org/",
        datetime(2024, 5, 6, 7, 8, 9, tzinfo=UTC),
        b"hello",
    )
    assert [(r["target_uri"], r["date"], r["payload"]) for r in records] == [
        expected
    ] * 2
    assert "error" in read(sized_frame)[0]


# All of these inputs are deliberately corrupted.
@pytest.mark.parametrize(
    ("damaged", "complaint"),
    [
        (make_zstd_frame(RECORD.replace(b"WARC/1.0", b"HTTP/1.0")), "WARC header"),
        (make_zstd_frame(RECORD.replace(b"warc-type:", b"warc-type")), "no field"),
        (make_zstd_frame(RECORD.replace(b"WARC-Date", b"Date")), "lacks warc-date"),
        (make_zstd_frame(RECORD.replace(b"2024-05", b"2024-15")), "no date"),
        (make_zstd_frame(RECORD.replace(b"Length: 5", b"Length: 6")), "Content-Length"),
        (make_zstd_frame(RECORD[:-2]), "Content-Length"),
        (make_zstd_frame(RECORD + RECORD), "Content-Length"),
        (make_zstd_frame(RECORD.replace(b"hello", b"jello")), "warc-block-digest"),
        (make_zstd_frame(RECORD + b" " * 10_000), "larger than"),
        (make_zstd_frame(RECORD)[:-4] + b"\0\0\0\0", "checksum"),
        (make_zstd_frame(RECORD)[:40], ""),
        (b"rubbish", "no Zstandard frame"),
    ],
)
def test_reports_corrupt_record_without_affecting_others(damaged, complaint):
    before, corrupt_record, after = read(
        make_zstd_frame(RECORD) + damaged + make_zstd_frame(RECORD)
    )
    assert before["payload"] == after["payload"] == b"hello"
    assert complaint in corrupt_record["error"] and corrupt_record["length"] == len(
        damaged
    )


@settings(max_examples=300, deadline=None)
@given(st.integers(0, 600), st.integers(0, 600), st.binary(max_size=6))
def test_record_lengths_sum_to_corrupt_archive_size(start, end, noise):
    archive = 3 * make_zstd_frame(RECORD)
    corrupt_archive = archive[:start] + noise + archive[end:]
    records = read(corrupt_archive)
    assert sum(record["length"] for record in records) == len(corrupt_archive)
    assert all("error" in record or record["payload"] == b"hello" for record in records)


def test_empty_input_writes_no_archives_and_missing_directory_raises(spark, tmp_path):
    assert (
        write_archives(make_pages_df(spark, []), str(tmp_path / "none")).collect() == []
    )
    assert read_archives(spark, str(tmp_path / "none")).collect() == []
    with pytest.raises(MissingInputError):
        read_archives(spark, str(tmp_path / "absent"))
