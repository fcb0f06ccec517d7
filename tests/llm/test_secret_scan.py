"""Tests for secret scanning. All keys, tokens and passwords are fake and grant no access."""

import base64
import hashlib
import json
import random
import re
import textwrap

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from stratafit.llm import plans
from stratafit.llm.key_formats import OPENSSH_MAGIC, find_keys
from tests.llm.corpus import documents, read_sample_rows

ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
TEXT_FRAGMENTS = ["TOKEN", "toKen", "api_key", "=", ": ", '"', "é😀", " "]
TEXT_FRAGMENTS += ["AKIA", "A1B2C3D4", "0123abcdef45"]


def base_spans(text: str) -> list[tuple]:
    rules = [
        ("assign", ASSIGNMENT_PATTERN, 2, 6),
        ("access", "AKIA[A-Z0-9]+", 0, 20),
        ("hex", "[0-9a-f]+", 0, 24),
    ]
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in rules
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def random_bytes(n_bytes: int) -> bytes:
    return random.Random(n_bytes).randbytes(n_bytes)


def der(tag: int, *parts: bytes) -> bytes:
    content = b"".join(parts)
    length = (
        bytes([len(content)])
        if len(content) < 128
        else b"\x82" + len(content).to_bytes(2)
    )
    return bytes([tag]) + length + content


def encode_ssh_strings(*parts: bytes) -> bytes:
    return b"".join(len(part).to_bytes(4) + part for part in parts)


def make_pgp_packet(tag: int, body: bytes) -> bytes:
    """Build an OpenPGP packet, using the legacy header format for bodies of 192 bytes or more."""
    if len(body) < 192:
        return bytes([0xC0 | tag, len(body)]) + body
    return bytes([0x81 | tag << 2]) + len(body).to_bytes(2) + body


def openpgp_key(key_tag: int, signature_algorithm: bytes = b"\1") -> bytes:
    key = b"\4" + random_bytes(4) + b"\1" + random_bytes(300)
    signature = b"\4\x13" + signature_algorithm + random_bytes(90)
    return (
        make_pgp_packet(key_tag, key)
        + make_pgp_packet(13, b"Nobody")
        + make_pgp_packet(2, signature)
    )


def make_jwt(header: object, n_signature_bytes: int) -> str:
    parts = (
        json.dumps(header).encode(),
        b'{"sub": "nobody"}',
        random_bytes(n_signature_bytes),
    )
    return ".".join(
        base64.urlsafe_b64encode(part).decode().rstrip("=") for part in parts
    )


def wrap_base64(data: bytes, line_break: str = "\n") -> str:
    return line_break.join(textwrap.wrap(base64.b64encode(data).decode(), 64))


ALGORITHM = der(0x30, der(6, bytes.fromhex("2b6570")))
OPENSSH_HEADER = (
    OPENSSH_MAGIC + encode_ssh_strings(b"none", b"none", b"") + (1).to_bytes(4)
)
KEYS = {
    "rsa_key": der(
        0x30, der(2, b"\0"), *(der(2, random_bytes(64 + n)) for n in range(8))
    ),
    "dsa_key": der(
        0x30, der(2, b"\0"), *(der(2, random_bytes(40 + n)) for n in range(5))
    ),
    "ec_key": der(0x30, der(2, b"\1"), der(4, random_bytes(41))),
    "pkcs8_key": der(0x30, der(2, b"\0"), ALGORITHM, der(4, der(4, random_bytes(32)))),
    "encrypted_key": der(
        0x30, der(0x30, der(6, b"*\x86H\x86\xf7\r\1\5\r")), der(4, random_bytes(90))
    ),
    "openssh_key": OPENSSH_HEADER
    + encode_ssh_strings(random_bytes(51), random_bytes(136)),
    "openpgp_key": openpgp_key(5),
}
LINE_SEPARATORS = {
    "none": "",
    "blank": " ",
    "trailing blank": " \n",
    "quoted mail": "\n> > ",
    "comment": "\n  // ",
    "added lines": "\n+",
    "removed lines": "\r\n-",
    "string literals": '\\n" +\n    "',
    "escaped twice": "\\\\n",
    "markup": "<br />\n",
    "character reference": "&#10;",
}


@given(
    st.binary(),
    st.sampled_from([b"", b"\x30", b"\x30\6\2\1", b"\x94\1\4", OPENSSH_MAGIC]),
)
def test_key_parser_handles_arbitrary_bytes(data, prefix):
    assert all(kind in KEYS for kind, _, _ in find_keys(prefix + data))


def test_sample_findings_match_regex_reference(spark, data_dir):
    def get_expected_findings(text: str) -> tuple:
        spans = base_spans(text)
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = (
            sum(span[0] == kind for span in spans)
            for kind in ("assign", "access", "hex")
        )
        return (
            *counts,
            hashlib.sha256(serialized_spans.encode()).hexdigest(),
            serialized_spans,
        )

    rows = read_sample_rows(data_dir, "documents")
    actual = set(map(tuple, plans.secret_findings(spark, data_dir).collect()))
    assert actual == {
        (row["doc_id"], *get_expected_findings(row["text"] or "")) for row in rows
    }
