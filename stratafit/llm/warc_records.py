"""Serialize and parse WARC 1.1 records, one gzip member each. Never reads the system clock."""

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

from stratafit.errors import InvalidInputError

VERSION = b"WARC/1.1\r\n"
HEADER_TERMINATOR = b"\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Target URI for pages without a URL, since the WARC format requires one.
PLACEHOLDER_URL = "about:invalid"
# Extension header fields for the page id and, in revisit records, the original page's id.
PAGE_ID = "Page-ID"
ORIGINAL_ID = "Refers-To-Page-ID"


class Capture(NamedTuple):
    """The unique key of a record. ``repeat`` is the number of preceding identical rows."""

    page_id: int | None
    url: str | None
    payload_digest: str
    repeat: int = 0

    @property
    def target(self) -> str:
        """The target URI, with spaces, control and non-ASCII characters percent-encoded."""
        return (
            quote(self.url, safe="!#$%&'()*+,/:;=?@[]~")
            if self.url
            else PLACEHOLDER_URL
        )

    @property
    def record_id(self) -> str:
        """The ``WARC-Record-ID``, deterministic across runs."""
        return _record_id(
            f"{self.page_id} {self.payload_digest} {self.repeat} {self.url!a}"
        )


def digest(data: bytes) -> str:
    """Return the SHA-1 digest in uppercase base32."""
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def build_info_record(file_name: str, date: str) -> bytes:
    """Build the warcinfo record that starts each file."""
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _record_id(f"{file_name} {date}"),
        "WARC-Date": date,
        "WARC-Filename": file_name,
        "Content-Type": "application/warc-fields",
    }
    return _build_gzip_member(
        fields, b"software: stratafit\r\nformat: WARC File Format 1.1\r\n"
    )


def build_page_record(
    capture: Capture, payload: bytes, original: Capture | None, date: str
) -> bytes:
    """Build a response record, or a revisit record (HTTP headers only) if ``original`` is given."""
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": capture.record_id,
        "WARC-Date": date,
        "WARC-Target-URI": capture.target,
        "WARC-Payload-Digest": f"sha1:{capture.payload_digest}",
        PAGE_ID: capture.page_id,
        "Content-Type": "application/http; msgtype=response",
    }
    if original:
        fields |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": original.record_id,
            "WARC-Refers-To-Target-URI": original.target,
            "WARC-Refers-To-Date": date,
            ORIGINAL_ID: original.page_id,
        }
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    return _build_gzip_member(
        fields,
        b"HTTP/1.1 200 OK\r\n"
        + _serialize_header(http_headers)
        + (b"" if original else payload),
    )


def parse_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield ``(fields, block)`` per record of a decompressed stream, verifying block digests."""
    while version := stream.readline():
        header_lines = []
        while (line := stream.readline()).strip():
            header_lines.append(line)
        fields = _parse_header_fields(header_lines)
        block = stream.read(int(fields.get("Content-Length", 0)))
        is_framed = (
            version == VERSION
            and stream.read(len(HEADER_TERMINATOR)) == HEADER_TERMINATOR
        )
        if not is_framed or fields.get("WARC-Block-Digest") != f"sha1:{digest(block)}":
            raise InvalidInputError(
                f"the record {fields.get('WARC-Record-ID')} is damaged"
            )
        yield fields, block


def record_to_row(fields: dict[str, str], block: bytes) -> dict:
    """Convert a parsed response or revisit record to a row. Revisits have a null ``payload``."""
    http_headers, _, payload = block.partition(HEADER_TERMINATOR)
    page_id, refers_to = (fields.get(name) for name in (PAGE_ID, ORIGINAL_ID))
    return {
        "page_id": page_id and int(page_id),
        "url": (
            None
            if fields["WARC-Target-URI"] == PLACEHOLDER_URL
            else fields["WARC-Target-URI"]
        ),
        "record_type": fields["WARC-Type"],
        "payload_bytes": int(
            _parse_header_fields(http_headers.split(b"\r\n")[1:])["Content-Length"]
        ),
        "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha1:"),
        "refers_to": refers_to and int(refers_to),
        "payload": payload if fields["WARC-Type"] == "response" else None,
    }


def _record_id(name: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _serialize_header(fields: dict) -> bytes:
    lines = (
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return "".join(lines).encode() + b"\r\n"


def _parse_header_fields(lines: list[bytes]) -> dict[str, str]:
    parts = (line.decode().partition(":") for line in lines)
    return {name: value.strip() for name, _, value in parts}


def _build_gzip_member(fields: dict, block: bytes) -> bytes:
    fields = fields | {
        "WARC-Block-Digest": f"sha1:{digest(block)}",
        "Content-Length": len(block),
    }
    return zlib.compress(
        VERSION + _serialize_header(fields) + block + HEADER_TERMINATOR,
        wbits=16 + zlib.MAX_WBITS,
    )
