"""Format and parse WARC 1.1 response and revisit records. Each is a separate gzip member, to allow random access."""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
from collections.abc import Mapping
from typing import NamedTuple

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_HEADER_TERMINATOR = b"\r\n\r\n"
_GZIP_LEVEL = 3


class PageRef(NamedTuple):
    """The id and target URI that identify a page in a WARC record."""

    page_id: int | None
    uri: str


def payload_digest(payload: bytes) -> str:
    """Return the payload's SHA-1 digest in uppercase Base32."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def format_record(
    page: PageRef, payload: bytes, date: str, original: PageRef | None = None
) -> bytes:
    """Serialize a response record or, if ``original`` is given, a revisit of it that keeps only the HTTP headers."""
    digest = payload_digest(payload)
    block = _format_headers(
        "HTTP/1.1 200 OK",
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)},
    )
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": _make_record_id(page, digest, date),
    }
    if original is None:
        block += payload
    else:
        fields |= {
            "WARC-Type": "revisit",
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": _make_record_id(original, digest, date),
            "WARC-Refers-To-Target-URI": original.uri,
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": original.page_id,
        }
    fields |= {
        "WARC-Date": date,
        "WARC-Target-URI": page.uri,
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Page-ID": page.page_id,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    return gzip.compress(
        _format_headers("WARC/1.1", fields) + block + _HEADER_TERMINATOR,
        _GZIP_LEVEL,
        mtime=0,
    )


def parse_record(gzip_member: bytes) -> dict:
    """Parse a record into its fields. Raise ``ValueError`` if a response's payload does not match its digest."""
    fields, body = _parse_headers(gzip.decompress(gzip_member))
    http_headers, payload = _parse_headers(body[: int(fields["Content-Length"])])
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    is_response = fields["WARC-Type"] == "response"
    if is_response and payload_digest(payload) != digest:
        raise ValueError(
            f"the payload of {fields['WARC-Record-ID']} does not have its digest"
        )
    return {
        "page_id": _get_int_header(fields, "Page-ID"),
        "url": fields["WARC-Target-URI"],
        "record_type": fields["WARC-Type"],
        "refers_to": _get_int_header(fields, "Refers-To-Page-ID"),
        "payload_bytes": (
            len(payload)
            if is_response
            else _get_int_header(http_headers, "Content-Length")
        ),
        "payload_digest": digest,
        "payload": payload if is_response else None,
    }


def _make_record_id(page: PageRef, digest: str, date: str) -> str:
    """Derive a deterministic id from the record's content, so a revisit written by another task can reference it."""
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{page.uri} {page.page_id} {digest} {date}')}>"


def _format_headers(start_line: str, fields: Mapping[str, object]) -> bytes:
    lines = [
        start_line,
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    return "\r\n".join(lines).encode() + _HEADER_TERMINATOR


def _parse_headers(message: bytes) -> tuple[dict[str, str], bytes]:
    header_block, _, body = message.partition(_HEADER_TERMINATOR)
    return (
        dict(line.split(": ", 1) for line in header_block.decode().split("\r\n")[1:]),
        body,
    )


def _get_int_header(fields: Mapping[str, str], name: str) -> int | None:
    return int(fields[name]) if name in fields else None
