"""Build and parse individual WARC 1.1 records (ISO 28500) and their CDXJ index lines."""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import re
import string
import uuid
from datetime import datetime
from typing import NamedTuple
from urllib.parse import quote

_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)

_BLANK_LINE = b"\r\n\r\n"
_GZIP_MAGIC = b"\x1f\x8b"
_HOST_AND_PATH = re.compile(r"\w+://(?:www\.)?([^/?#]*)/?([^#]*)")


class Page(NamedTuple):
    """The ID and URL of the page stored in a record."""

    page_id: int | None
    url: str | None

    @property
    def target(self) -> str:
        """The URL percent-encoded to header-safe printable ASCII, or a URN if the page has no URL."""
        return (
            quote(self.url, safe=string.punctuation)
            if self.url
            else f"urn:page:{self.page_id}"
        )


class Record(NamedTuple):
    """A parsed WARC record. For a revisit record, the size and digest describe the referenced payload."""

    page_id: int | None
    url: str | None
    record_type: str | None
    record_id: str | None
    refers_to: int | None
    refers_to_record: str | None
    payload_bytes: int | None
    payload_digest: str | None
    payload: bytes | None


def payload_digest(payload: bytes) -> str:
    """Return the base32-encoded SHA-1 digest of the payload."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def build_record(
    page: Page,
    payload: bytes,
    digest: str,
    captured_at: datetime,
    original: Page | None,
) -> bytes:
    """Build a response record or, if ``original`` is given, a revisit record that references its response."""
    date = f"{captured_at:%Y-%m-%dT%H:%M:%SZ}"

    def build_record_id(record_page: Page) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{record_page.target} {record_page.page_id} {date} {digest}').urn}>"

    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": build_record_id(page),
        "WARC-Date": date,
        "WARC-Target-URI": page.target,
        "WARC-Page-ID": page.page_id,
        "WARC-Payload-Digest": f"sha1:{digest}",
    }
    block = _build_header(
        "HTTP/1.1 200 OK",
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)},
    )
    if original:
        fields |= {
            "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
            "WARC-Refers-To": build_record_id(original),
            "WARC-Refers-To-Target-URI": original.target,
            "WARC-Refers-To-Date": date,
            "WARC-Refers-To-Page-ID": original.page_id,
        }
    else:
        block += payload
    fields |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    return _build_header("WARC/1.1", fields) + block + _BLANK_LINE


def parse_record(data: bytes) -> Record:
    """Parse one record, optionally gzipped. Raises an error on truncation or a digest mismatch."""
    if data.startswith(_GZIP_MAGIC):
        data = gzip.decompress(data)
    fields, body = _split_header(data)
    if not data.startswith(b"WARC/") or not 0 <= int(
        fields.get("content-length", -1)
    ) <= len(body):
        raise ValueError("The bytes are no whole WARC record.")
    http_headers = {}
    payload = body[: int(fields["content-length"])]
    if fields.get("content-type", "").startswith("application/http"):
        http_headers, payload = _split_header(payload)

    declared_digest = re.fullmatch(
        r"sha1:([A-Z2-7]{32})", fields.get("warc-payload-digest", "")
    )
    if fields.get("warc-type") == "revisit":
        size = _parse_int(http_headers.get("content-length"))
        digest = declared_digest and declared_digest[1]
        payload = None
    else:
        size = len(payload)
        digest = payload_digest(payload)
        # WARC writers disagree on whether the digest covers the transfer encoding.
        if (
            declared_digest
            and declared_digest[1] != digest
            and "transfer-encoding" not in http_headers
        ):
            raise ValueError(
                f"The payload of {fields.get('warc-record-id')} doesn't match its digest."
            )
    return Record(
        page_id=_parse_int(fields.get("warc-page-id")),
        url=fields.get("warc-target-uri"),
        record_type=fields.get("warc-type"),
        record_id=fields.get("warc-record-id"),
        refers_to=_parse_int(fields.get("warc-refers-to-page-id")),
        refers_to_record=fields.get("warc-refers-to"),
        payload_bytes=size,
        payload_digest=digest,
        payload=payload,
    )


def build_index_line(url: str, captured_at: datetime, **fields: str | int) -> str:
    """Build a CDXJ line. The SURT-style key reverses the host labels so that sorting groups lines by site."""
    key = url.lower()
    if url_match := _HOST_AND_PATH.match(key):
        key = f"{','.join(reversed(url_match[1].split('.')))})/{url_match[2]}"
    return f"{quote(key, safe=',)/:?&=%')} {captured_at:%Y%m%d%H%M%S} {json.dumps({'url': url, **fields})}\n"


def parse_index_line(line: bytes) -> dict | None:
    """Return the JSON fields of a CDXJ line, or ``None`` for a blank or metadata line."""
    if not line.strip() or line.startswith(b"!"):
        return None
    return json.loads(line.split(b" ", 2)[2])


def _build_header(first_line: str, fields: dict) -> bytes:
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    return "\r\n".join([first_line, *lines]).encode() + _BLANK_LINE


def _split_header(message: bytes) -> tuple[dict[str, str], bytes]:
    header, _, body = message.partition(_BLANK_LINE)
    lines = (
        line.partition(":")
        for line in header.decode(errors="replace").split("\r\n")[1:]
    )
    return {name.lower(): value.strip() for name, _, value in lines}, body


def _parse_int(text: str | None) -> int | None:
    return int(text) if text and text.removeprefix("-").isdecimal() else None
