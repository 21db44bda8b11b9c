"""Test WARC archive round trips. The pages and the corrupted data are synthetic."""

import gzip
import hashlib
from pathlib import Path

import pytest

from skyledger.llm import warc_records
from skyledger.llm.warc import (
    MAX_GAP_BYTES,
    MAX_READ_BYTES,
    RecordLocation,
    WebArchive,
    coalesce_reads,
)
from tests.comparison import assert_same_rows
from tests.llm.corpus import add_conflicting_columns

PAGE_SCHEMA = "page_id long, url string, html string"
RECORD_LIKE_BODY = "é\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n" * 5
BODIES = [
    None,
    "",
    "x" * 99,
    "x" * 100,
    "é" * 50,
    RECORD_LIKE_BODY,
    "long " * 1_000_000,
]


def test_round_trip_with_revisits_and_selective_reads(spark, tmp_path, at_either_size):
    rows = [(i - 3, f"https://example.org/{i}", BODIES[i % 7]) for i in range(20)]
    rows += [(i, None, BODIES[3]) for i in range(100, 160)]
    pages_df = spark.createDataFrame(
        [*rows, rows[0], (None, "https://example.org/", "no id")], PAGE_SCHEMA
    )
    archive = WebArchive.write(
        add_conflicting_columns(pages_df), str(tmp_path / "an archive"), file_bytes=900
    )

    expected, first_id_by_digest = [], {}
    for page_id, url, html in rows:
        payload = (html or "").encode()
        digest = hashlib.sha256(payload).hexdigest()
        is_revisit = (
            len(payload) >= 100
            and first_id_by_digest.setdefault(digest, page_id) != page_id
        )
        content = (
            ("revisit", first_id_by_digest[digest], None)
            if is_revisit
            else ("response", None, payload)
        )
        expected.append((page_id, url, len(payload), digest, *content))

    # A partial file left by a lost executor is not indexed, so reads must ignore it.
    Path(archive.folder, "records", "unfinished.warc.gz").write_bytes(b"\x1f\x8b")
    assert_same_rows(archive.read(), expected)
    selected_df = archive.index().where("url LIKE '%5'")
    assert_same_rows(archive.read(selected_df), [expected[5], expected[15]])
    for entry in selected_df.collect():
        warc_bytes = Path(archive.folder, "records", entry.file).read_bytes()
        record = gzip.decompress(warc_bytes[entry.offset : entry.offset + entry.length])
        assert record.startswith(b"WARC/1.1\r\nWARC-Type: response\r\n")
        assert f"WARC-Target-URI: {entry.url}\r\n".encode() in record


def test_coalesces_reads_within_gap_and_size_limits():
    offset_past_max_gap = 20 + 2 * MAX_GAP_BYTES + 1
    spans = [
        (0, 10),
        (0, 10),
        (10 + MAX_GAP_BYTES, 10),
        (offset_past_max_gap, 10),
        (offset_past_max_gap + 10, MAX_READ_BYTES),
    ]
    locations = [RecordLocation("file", *span) for span in spans]
    assert list(coalesce_reads(locations)) == [
        locations[:3],
        locations[3:4],
        locations[4:],
    ]


def test_prevents_url_header_injection_and_detects_digest_mismatch():
    digest = hashlib.sha256(b"x").hexdigest()
    record = warc_records.WarcRecord(
        1, "http://é/\r\nWARC-Type: revisit", 1, digest, "response", None, b"x"
    )

    def round_trip(record):
        return warc_records.decode(
            warc_records.encode(record, "urn:test", "2024-01-01T00:00:00Z")
        )

    assert round_trip(record) == record._replace(
        url="http://%C3%A9/%0D%0AWARC-Type:%20revisit"
    )
    with pytest.raises(ValueError, match="digest"):
        round_trip(record._replace(payload=b"y"))


def test_empty_input_writes_empty_archive(spark, tmp_path):
    assert (
        WebArchive.write(spark.createDataFrame([], PAGE_SCHEMA), str(tmp_path))
        .read()
        .isEmpty()
    )
