"""Encode and decode WARC 1.1 (ISO 28500) records, each stored as a separate gzip member."""

import gzip
import hashlib
import string
from typing import NamedTuple
from urllib.parse import quote

RESPONSE, REVISIT = "response", "revisit"

# The standard revisit profile for a payload that is already stored in another record.
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_BLANK_LINE = b"\r\n\r\n"
_COMPRESSION_LEVEL = 3


class WarcRecord(NamedTuple):
    """An archived page. A revisit has no ``payload``, only the original's size and SHA-256."""

    page_id: int
    url: str | None
    payload_bytes: int
    payload_digest: str
    record_type: str
    refers_to: int | None
    payload: bytes | None


def encode(record: WarcRecord, collection_id: str, date: str) -> bytes:
    """Serialize a record as a gzip member. Its record id is ``<collection_id>#<page_id>``.

    Spaces, control characters and non-ASCII characters in the URL are percent-encoded. If the page
    has no URL, the record id is used as the target URI.
    """
    record_id = f"{collection_id}#{record.page_id}"
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": record.payload_bytes,
    }
    block = _encode_header("HTTP/1.1 200 OK", http_headers) + (record.payload or b"")
    warc_headers = {
        "WARC-Type": record.record_type,
        "WARC-Record-ID": f"<{record_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": quote(record.url or record_id, safe=string.punctuation),
        "WARC-Payload-Digest": f"sha256:{record.payload_digest}",
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    if record.record_type == REVISIT:
        warc_headers["WARC-Profile"] = _IDENTICAL_PAYLOAD_PROFILE
        warc_headers["WARC-Refers-To"] = f"<{collection_id}#{record.refers_to}>"
    return gzip.compress(
        _encode_header("WARC/1.1", warc_headers) + block + _BLANK_LINE,
        _COMPRESSION_LEVEL,
        mtime=0,
    )


def decode(member: bytes) -> WarcRecord:
    """Parse a record written by ``encode``. Raise ``ValueError`` on a length or digest mismatch."""
    warc_headers, body = _split_header(gzip.decompress(member))
    if body[int(warc_headers["Content-Length"]) :] != _BLANK_LINE:
        raise ValueError(
            f"{warc_headers['WARC-Record-ID']} does not have the length it states"
        )
    http_headers, payload = _split_header(body[: -len(_BLANK_LINE)])
    record_id = warc_headers["WARC-Record-ID"].strip("<>")
    target_uri = warc_headers["WARC-Target-URI"]
    digest = warc_headers["WARC-Payload-Digest"].removeprefix("sha256:")
    is_revisit = warc_headers["WARC-Type"] == REVISIT
    if not is_revisit and hashlib.sha256(payload).hexdigest() != digest:
        raise ValueError(f"{record_id} does not have the digest it states")
    return WarcRecord(
        page_id=_parse_page_id(record_id),
        url=None if target_uri == record_id else target_uri,
        payload_bytes=int(http_headers["Content-Length"]),
        payload_digest=digest,
        record_type=warc_headers["WARC-Type"],
        refers_to=(
            _parse_page_id(warc_headers["WARC-Refers-To"].strip("<>"))
            if is_revisit
            else None
        ),
        payload=None if is_revisit else payload,
    )


def _parse_page_id(record_id: str) -> int:
    return int(record_id.rpartition("#")[2])


def _encode_header(first_line: str, fields: dict) -> bytes:
    lines = [first_line, *(f"{name}: {value}" for name, value in fields.items())]
    return "\r\n".join(lines).encode() + _BLANK_LINE


def _split_header(content: bytes) -> tuple[dict[str, str], bytes]:
    header, _, body = content.partition(_BLANK_LINE)
    return dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:]), body
