"""Tests for lossless WARC round trips and for reading synthetic, deliberately corrupt archives."""

import gzip
import hashlib
from collections import Counter

import pytest

from flatwise.llm import warc_writer
from flatwise.llm.warc_format import records
from flatwise.llm.warc_reader import read_warc, resolve_revisits
from flatwise.llm.warc_writer import ArchiveLayout, rename_to_warc_gz, write_warc
from tests.llm.corpora import random_prose, table

SCHEMA = "page_id long, url string, html string"
URL = "http://example.com/"
WARC_LIKE_PAYLOAD = "0\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n\0é😀" * 40
PAGES = [
    (9, URL, WARC_LIKE_PAYLOAD),
    (4, URL, WARC_LIKE_PAYLOAD),
    (9, URL, WARC_LIKE_PAYLOAD),
    (1, f"{URL}a b\r\nWARC-Type: revisit", "é" * 50),
    (2, None, "é" * 50),
    (5, URL, "x" * 99),
    (6, URL, "x" * 99),
    (6, URL, "x" * 99),
    (7, URL, None),
    (8, "", ""),
    (None, URL, random_prose(100_000, 1)),
]


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("warc") / "archive"
    layout = ArchiveLayout(chunk_bytes=37, segment_bytes=500)
    write_warc(table(spark, PAGES, SCHEMA), str(output_dir), layout)
    rename_to_warc_gz(spark, str(output_dir))
    return output_dir


def test_pages_round_trip_and_duplicate_payloads_become_revisits(spark, archive):
    actual = resolve_revisits(
        read_warc(spark, str(archive)), "page_id", "payload"
    ).collect()
    assert len(actual) == len(set(PAGES))
    by_id = {row.page_id: row for row in actual}
    for page_id, _, html in PAGES:
        row, payload = by_id[page_id and str(page_id)], (html or "").encode()
        assert row.problem is None
        assert (row.original or row).payload == payload
        assert row.stated_digest == f"sha256:{hashlib.sha256(payload).hexdigest()}"
    revisits = {
        r.page_id: r.original.page_id for r in actual if r.record_type == "revisit"
    }
    assert revisits == {"9": "4", "2": "1"}
    assert by_id["1"].url == f"{URL}a%20b%0D%0AWARC-Type:%20revisit"
    assert by_id["2"].url == "about:blank"


def test_writes_gzipped_records_with_unique_ids_and_bounded_block_size(archive):
    contents = (
        gzip.decompress(path.read_bytes()) for path in archive.glob("*.warc.gz")
    )
    files = [data for data in contents if data]
    assert all(
        data.startswith(b"WARC/1.1\r\n") and data.endswith(b"\r\n\r\n")
        for data in files
    )
    written = [record for data in files for record in records(data)]
    assert len({fields["warc-record-id"] for fields, _ in written}) == len(written)
    assert max(len(block) for _, block in written) == 500
    assert Counter(fields["warc-type"] for fields, _ in written)["continuation"] > 1000


def test_files_are_sized_by_bytes_regardless_of_page_length(spark, tmp_path):
    pages = [(n, URL, random_prose(20 if n < 1500 else 3000, n)) for n in range(1600)]
    layout = ArchiveLayout(segment_bytes=1000, file_bytes=400_000)
    output_dir = tmp_path / "archive"
    write_warc(table(spark, pages, SCHEMA).coalesce(1), str(output_dir), layout)
    _, *full_file_sizes = sorted(
        filter(None, (path.stat().st_size for path in output_dir.glob("part-*")))
    )
    assert len(full_file_sizes) > 2
    assert all(1 <= size / layout.file_bytes < 1.4 for size in full_file_sizes)
    actual = {
        int(row.page_id): row.payload
        for row in read_warc(spark, str(output_dir)).collect()
    }
    assert actual == {page_id: html.encode() for page_id, _, html in pages}


def test_large_gzip_member_ends_with_line_separator():
    content = bytes(1 << 24)
    assert (
        gzip.decompress(warc_writer._as_line(gzip.compress(content)) + b"\0") == content
    )


def make_record(block, *fields):
    header = "\r\n".join(["WARC/1.0", *fields, f"content-length: {len(block)}"])
    return header.encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def make_response(record_id, block, *fields):
    type_fields = (
        "WARC-Type: response",
        "Content-Type: application/http;\r\n msgtype=response",
    )
    return make_record(block, f"WARC-Record-ID: {record_id}", *type_fields, *fields)


def make_continuation(origin_id, segment_number, block, total_length=None):
    fields = [
        f"WARC-Segment-Origin-ID: {origin_id}",
        f"WARC-Segment-Number: {segment_number}",
    ]
    last_segment_fields = (
        [f"WARC-Segment-Total-Length: {total_length}"] if total_length else []
    )
    return make_record(block, "WARC-Type: continuation", *fields, *last_segment_fields)


def test_reassembles_segments_across_files_and_reports_corruption(spark, tmp_path):
    header = b"HTTP/1.1 200 OK\r\ntransfer-encoding: Chunked\r\n\r\n"
    block = header + b"5;note=1\r\nhello\r\nA\r\n, segments\r\n0\r\nTrailer: x\r\n\r\n"
    seg1 = block[:50]
    seg2 = block[50:60]
    seg3 = block[60:]
    size = len(block)
    record_ids = ("whole", "gap", "open", "wrong")
    files = {
        "a.warc": b"".join(
            make_response(record_id, seg1, "WARC-Segment-Number: 1")
            for record_id in record_ids
        ),
        "b.warc.gz": gzip.compress(make_continuation("whole", 3, seg3, size))
        + gzip.compress(make_continuation("whole", 2, seg2) * 2),
        "c.warc": make_continuation("gap", 3, seg3, size)
        + make_continuation("open", 2, seg2)
        + make_continuation("wrong", 2, seg2 + seg3, size + 1)
        + make_continuation("orphan", 2, seg2, size)
        + make_response("framing", header + b"3\r\nlonger\r\n0\r\n\r\n")
        + make_response("plain", b"HTTP/1.0 200 OK\r\n\r\nbody")
        + make_record(b"about", "WARC-Type: warcinfo", "WARC-Record-ID: info"),
        "cut.warc.gz": gzip.compress(make_response("early", block))
        + gzip.compress(make_record(block))[:30],
        "noise.warc": b"no archive at all",
        "empty.warc": b"",
    }
    for name, content in files.items():
        (tmp_path / name).write_bytes(content)

    actual = read_warc(spark, str(tmp_path)).collect()
    assert {
        row.record_id: row.payload or row.problem for row in actual if row.record_id
    } == {
        "whole": b"hello, segments",
        "early": b"hello, segments",
        "plain": b"body",
        "info": b"about",
        "gap": "segments are missing or contradict each other",
        "orphan": "segments are missing or contradict each other",
        "open": "the last segment is missing",
        "wrong": "the segments have the wrong total length",
        "framing": "a chunk does not have its stated size",
    }
    corrupt_files = [
        row.file.rpartition("/")[2]
        for row in actual
        if not row.record_id and row.problem
    ]
    assert sorted(corrupt_files) == ["cut.warc.gz", "noise.warc"]


def test_empty_input_produces_empty_archive(spark, tmp_path):
    write_warc(table(spark, [], SCHEMA), str(tmp_path / "archive"))
    assert read_warc(spark, str(tmp_path / "archive")).isEmpty()
