"""Detect private keys and signed tokens by their structure rather than their entropy.

Public keys and certificates are also well formed, but they are not secrets and are ignored.
"""

import json
import re
from collections.abc import Iterator

# ASN.1 tags, and the bit that flags a constructed (nested) value.
INTEGER = 0x02
OCTETS = 0x04
OBJECT_ID = 0x06
SEQUENCE = 0x30
CONSTRUCTED = 0x20
# Encoded OID prefixes for PKCS #5 and #12 encryption, and for PKCS #7 content types.
ENCRYPTION_OIDS = (bytes.fromhex("2a864886f70d0105"), bytes.fromhex("2a864886f70d010c"))
CONTENT_TYPE_OID = bytes.fromhex("2a864886f70d0107")
MAX_DER_DEPTH = 16
OPENSSH_MAGIC = b"openssh-key-v1\0"
# The OpenPGP packet tags that make up a secret key, and the signature types that certify it.
SIGNATURE_PACKET = 2
KEY_PACKETS = (2, 5, 7, 12, 13, 14, 17)
CERTIFICATION_SIGNATURE_TYPES = (0x10, 0x11, 0x12, 0x13, 0x1F)
# Matches the start of a key: a DER sequence whose first value is a version or an algorithm, the
# OpenSSH magic bytes, or the header and version of an OpenPGP secret key packet.
KEY_HEADER_PATTERN = re.compile(
    rb"(?s)(?P<der>\x30(?:[\x00-\x7f]|\x81.|\x82..|\x83...)(?:\x02\x01|\x30\x81?.\x06))"
    rb"|(?P<openssh>openssh-key-v1\x00)"
    rb"|(?P<openpgp>[\x94\x95\xc5]..?[\x04-\x06])"
)
# Valid signature lengths in bytes for each JSON Web Signature algorithm.
SIGNATURE_LENGTHS = {
    **{f"HS{bits}": (bits // 8,) for bits in (256, 384, 512)},
    **{
        f"{rsa}{bits}": range(128, 1025)
        for rsa in ("RS", "PS")
        for bits in (256, 384, 512)
    },
    **{
        "ES256": (64,),
        "ES256K": (64,),
        "ES384": (96,),
        "ES512": (132,),
        "EdDSA": (64, 114),
    },
}

DerValue = tuple[int, "bytes | list[DerValue]"]


def find_keys(data: bytes) -> Iterator[tuple[str, int, int]]:
    """Yield ``(format, start, end)`` per private key, using its length fields to find the end."""
    parsers = {
        "der": _parse_der_key,
        "openssh": _parse_openssh_key,
        "openpgp": _parse_openpgp_key,
    }
    position = 0
    while header_match := KEY_HEADER_PATTERN.search(data, position):
        try:
            key_format, end = parsers[header_match.lastgroup](
                data, header_match.start()
            )
        except ValueError:
            key_format = None
        if key_format:
            yield key_format, header_match.start(), end
        position = end if key_format else header_match.start() + 1


def is_signed_token(header: bytes, signature: bytes) -> bool:
    """Return whether the header is JSON whose algorithm is consistent with the signature length."""
    try:
        fields = json.loads(header)
    except (ValueError, RecursionError):
        return False
    algorithm = fields.get("alg") if isinstance(fields, dict) else None
    return isinstance(algorithm, str) and len(signature) in SIGNATURE_LENGTHS.get(
        algorithm, ()
    )


def parse_der(
    data: bytes, start: int, limit: int, depth: int = 0
) -> tuple[DerValue, int]:
    """Parse a DER value into ``((tag, content), end)``. Raise ``ValueError`` on invalid lengths."""
    tag, length = data[start : start + 2]
    position = start + 2
    if length & 0x80:
        width = length & 0x7F
        if not 1 <= width <= 4:
            raise ValueError("not a definite length")
        length = int.from_bytes(data[position : position + width])
        position += width
    end = position + length
    if end > limit or depth > MAX_DER_DEPTH:
        raise ValueError("a value overruns its parent")
    if not tag & CONSTRUCTED:
        return (tag, data[position:end]), end
    values = []
    while position < end:
        value, position = parse_der(data, position, end, depth + 1)
        values.append(value)
    return (tag, values), end


def _parse_der_key(data: bytes, start: int) -> tuple[str | None, int]:
    (_, fields), end = parse_der(data, start, len(data))
    return _detect_der_format(fields), end


def _detect_der_format(fields: list[DerValue]) -> str | None:
    tags = [tag for tag, _ in fields]
    version = int.from_bytes(fields[0][1]) if tags[:1] == [INTEGER] else None
    if version in (0, 1) and tags[:9] == [INTEGER] * 9:
        return "rsa_key"
    if version == 0 and tags == [INTEGER] * 6:
        return "dsa_key"
    if version == 1 and tags[:2] == [INTEGER, OCTETS] and len(fields[1][1]) >= 20:
        return "ec_key"
    if (
        version in (0, 1)
        and tags[:3] == [INTEGER, SEQUENCE, OCTETS]
        and _get_leading_oid(fields[1])
    ):
        return "pkcs8_key"
    if (
        version == 3
        and tags[1:2] == [SEQUENCE]
        and _get_leading_oid(fields[1]).startswith(CONTENT_TYPE_OID)
    ):
        return "pkcs12_store"
    if tags == [SEQUENCE, OCTETS] and _get_leading_oid(fields[0]).startswith(
        ENCRYPTION_OIDS
    ):
        return "encrypted_key"
    return None


def _get_leading_oid(sequence: DerValue) -> bytes:
    """Return the OID at the start of a sequence, or empty bytes if there is none."""
    _, values = sequence
    return values[0][1] if values and values[0][0] == OBJECT_ID else b""


def _parse_openssh_key(data: bytes, start: int) -> tuple[str | None, int]:
    """Parse an OpenSSH key: three strings, a key count, public keys, and the private section."""

    def skip_strings(position: int, n_strings: int) -> int:
        for _ in range(n_strings):
            position += 4 + int.from_bytes(data[position : position + 4])
            if position > len(data):
                raise ValueError("a string overruns the key")
        return position

    count_offset = skip_strings(start + len(OPENSSH_MAGIC), 3)
    n_keys = int.from_bytes(data[count_offset : count_offset + 4])
    return "openssh_key" if n_keys else None, skip_strings(count_offset + 4, n_keys + 1)


def _parse_openpgp_key(data: bytes, start: int) -> tuple[str | None, int]:
    """Parse an OpenPGP secret key. A later packet must certify it using the key's algorithm."""
    (_, key, _), *rest = packets = list(_iter_key_packets(data, start))
    headers = tuple(
        key[:1] + bytes([sig_type]) + key[5:6]
        for sig_type in CERTIFICATION_SIGNATURE_TYPES
    )
    is_certified = any(
        tag == SIGNATURE_PACKET and body[:3] in headers for tag, body, _ in rest
    )
    return "openpgp_key" if is_certified else None, packets[-1][2]


def _iter_key_packets(data: bytes, position: int) -> Iterator[tuple[int, bytes, int]]:
    """Yield ``(tag, body, end)`` for consecutive complete key packets (RFC 9580, section 4.2)."""
    while len(header := data[position : position + 6]) == 6 and header[0] & 0x80:
        tag = header[0] & 0x3F
        if not header[0] & 0x40:
            tag, width = tag >> 2, 1 << (tag & 3)
            length = int.from_bytes(header[1 : 1 + width])
        elif header[1] < 192:
            width, length = 1, header[1]
        elif header[1] < 224:
            width = 2
            length = (header[1] - 192) * 256 + header[2] + 192
        else:
            width, length = 5, int.from_bytes(header[2:])
        position += 1 + width + length
        if tag not in KEY_PACKETS or position > len(data):
            return
        yield tag, data[position - length : position], position
