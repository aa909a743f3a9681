"""Serialize and parse WARC 1.1 records. Each is its own gzip member, so readers can seek to it."""

import base64
import gzip
import hashlib
import uuid
from collections.abc import Iterator
from typing import Any, BinaryIO
from urllib.parse import quote

from fieldlore.sources.tasks import pickle_module_by_value

# Standard profile URI for a revisit record whose payload is identical to another record's.
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)

_URI_SAFE_CHARS = "%/:?#[]@!$&'()*+,;="
_BLANK_LINE = b"\r\n\r\n"


def _compute_digest(content: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def _make_record_id(*key_parts: Any) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, '/'.join(map(str, key_parts)))}>"


def _escape_target_uri(url: str | None) -> str:
    """Percent-encode the URL, including spaces and line breaks, to prevent header injection."""
    return quote(url, safe=_URI_SAFE_CHARS) if url else "about:blank"


def _encode_headers(first_line: str, fields: dict[str, Any]) -> bytes:
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return "\r\n".join([first_line, *lines]).encode() + _BLANK_LINE


def _fields(lines: list[bytes]) -> dict[str, str]:
    pairs = (line.decode().partition(":") for line in lines)
    return {name.lower(): value.strip() for name, _, value in pairs}


def _build_gzip_member(fields: dict[str, Any], block: bytes) -> bytes:
    block_fields = {
        "WARC-Block-Digest": _compute_digest(block),
        "Content-Length": len(block),
    }
    record = _encode_headers("WARC/1.1", fields | block_fields) + block + _BLANK_LINE
    return gzip.compress(record, compresslevel=6, mtime=0)


def build_warcinfo_record(file_name: str, date: str) -> bytes:
    """Build the compressed ``warcinfo`` record that starts each file."""
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _make_record_id(date, file_name),
        "WARC-Date": date,
        "WARC-Filename": file_name,
        "Content-Type": "application/warc-fields",
    }
    return _build_gzip_member(
        fields, b"software: fieldlore\r\nformat: WARC File Format 1.1\r\n"
    )


def build_page_record(page: dict[str, Any], date: str) -> bytes:
    """Build a compressed response record, or a revisit record if the page has an ``original``.

    Record ids are deterministic, so a revisit can reference a record written by another task.
    """
    payload = page["payload"]
    original = page["original"]
    digest = _compute_digest(page["payload"])
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _make_record_id(date, page["page_id"], digest, page["copy"]),
        "WARC-Date": date,
        "WARC-Target-URI": _escape_target_uri(page["url"]),
        "WARC-Payload-Digest": digest,
        "Page-ID": page["page_id"],
        "Content-Type": "application/http;msgtype=response",
    }
    if original:
        fields |= {
            "WARC-Profile": IDENTICAL_PAYLOAD_PROFILE,
            "WARC-Refers-To": _make_record_id(date, original["page_id"], digest, 1),
            "WARC-Refers-To-Target-URI": _escape_target_uri(original["url"]),
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": original["page_id"],
        }
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    return _build_gzip_member(
        fields,
        _encode_headers("HTTP/1.1 200 OK", http_headers)
        + (b"" if original else payload),
    )


def _records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    while version := stream.readline():
        fields = _fields(list(iter(lambda: stream.readline().rstrip(), b"")))
        block = stream.read(int(fields["content-length"]))
        if not version.startswith(b"WARC/") or stream.read(4) != _BLANK_LINE:
            raise ValueError("a WARC record is cut off or has no proper frame")
        if _compute_digest(block) != fields["warc-block-digest"]:
            raise ValueError(
                f"record {fields['warc-record-id']} does not match its digest"
            )
        yield fields, block


def read_pages(gzip_stream: BinaryIO) -> Iterator[dict[str, Any]]:
    """Yield the response and revisit records of a compressed WARC file, verifying their digests."""
    for fields, block in _records(gzip.GzipFile(fileobj=gzip_stream, mode="rb")):
        if (record_type := fields["warc-type"]) not in ("response", "revisit"):
            continue
        http_headers, _, payload = block.partition(_BLANK_LINE)
        digest = fields["warc-payload-digest"]
        if record_type == "response" and _compute_digest(payload) != digest:
            raise ValueError(
                f"the payload of {fields['warc-record-id']} does not match its digest"
            )
        page_id = fields.get("page-id")
        refers_to = fields.get("refers-to-page-id")
        yield {
            "page_id": page_id and int(page_id),
            "url": fields["warc-target-uri"],
            "record_type": record_type,
            "record_id": fields["warc-record-id"],
            "refers_to": refers_to and int(refers_to),
            "refers_to_record": fields.get("warc-refers-to"),
            "payload_bytes": int(
                _fields(http_headers.split(b"\r\n")[1:])["content-length"]
            ),
            "payload_digest": base64.b32decode(digest.removeprefix("sha1:")).hex(),
            "payload": payload if record_type == "response" else None,
        }


pickle_module_by_value(__name__)
