"""Find and decode base64 and hex in text, including line-wrapped, quoted or escaped values."""

import base64
import math
import re
import string
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np

from stratafit.llm.key_formats import find_keys

# Formatting around or within an encoded value that could be mistaken for encoded digits.
FORMATTING_PATTERN = re.compile(
    r"""
      -{5,}                                         # armor
    | \\[rnx] | &\#1[03]; | <br\ ?/?>               # escapes, and line breaks in HTML
    | ["']\s*+\+\s*+["']                            # the plus between two string literals
    | ^[ \t]*+//[ ]                                 # the start of a comment line
    | ^[+-](?=[ \t]|(?:[A-Za-z0-9+/=]{2})++\r?$)    # the sign of a line in a diff
    | \b0x(?=[0-9a-fA-F]{2}\b)                      # the prefix of a byte
    """,
    re.VERBOSE | re.MULTILINE,
)
# A literal or JSON-escaped line break, followed by optional indentation.
LINE_BREAK = r"(?:\r?\n|(?:\\r)?\\n)[ \t]*"
ENCODED_LINE = re.compile(r"(?<!\\)[A-Za-z0-9+/_-]{24,}={0,2}")
NEXT_LINE = re.compile(rf"{LINE_BREAK}([A-Za-z0-9+/_-]+={{0,2}}|={{1,2}})")
# Minimum mean fragment length for a base64 value. Words in prose are shorter.
MIN_FRAGMENT_DIGITS = 16
_ENCODED_FRAGMENT = re.compile(r"[A-Za-z0-9+/_-]+")
_VALUE_END = re.compile(r"(?![A-Za-z0-9])={0,2}")


def from_hex(digits: str) -> bytes:
    """Decode hex, ignoring an incomplete trailing byte. Return empty bytes for invalid input."""
    try:
        return bytes.fromhex(digits[: len(digits) // 2 * 2])
    except ValueError:
        return b""


def from_base64(digits: str) -> bytes:
    """Decode standard or URL-safe base64, padded or not, ignoring an incomplete trailing byte."""
    digits = digits.rstrip("=")
    return base64.urlsafe_b64decode(digits + "A" * (-len(digits) % 4))[
        : len(digits) * 3 // 4
    ]


@dataclass(frozen=True)
class _Encoding:
    alphabet: str
    bits: int
    decode: Callable[[str], bytes]

    @cached_property
    def is_digit(self) -> np.ndarray:
        return np.isin(np.arange(256), list(self.alphabet.encode()))


_HEX = _Encoding(string.hexdigits, 4, from_hex)
_BASE64 = _Encoding(string.ascii_letters + string.digits + "+/-_", 6, from_base64)


def find_encoded_keys(text: str) -> Iterator[tuple[str, int, int]]:
    """Yield ``(format, start, end)`` for each base64- or hex-encoded private key in the text.

    Detection does not rely on line structure or ASCII armor. All encoded digits in the text are
    decoded as one stream, once per possible byte alignment, and the bytes are scanned for keys.
    """
    cleaned_text = FORMATTING_PATTERN.sub(lambda match: " " * len(match[0]), text)
    characters = np.frombuffer(cleaned_text.encode("ascii", "replace"), np.uint8)
    for encoding in (_BASE64, _HEX):
        positions = np.flatnonzero(encoding.is_digit[characters])
        digits = characters[positions].tobytes().decode()
        for offset in range(8 // math.gcd(8, encoding.bits)):
            for key_format, start_byte, end_byte in find_keys(
                encoding.decode(digits[offset:])
            ):
                start = int(positions[offset + 8 * start_byte // encoding.bits])
                end = int(positions[offset + (8 * end_byte - 1) // encoding.bits]) + 1
                padding = _VALUE_END.match(cleaned_text, end)
                if padding and _is_single_encoded_value(
                    cleaned_text[start:end], encoding
                ):
                    yield key_format, start, padding.end()


def find_encoded_values(text: str) -> Iterator[list[tuple[int, int]]]:
    """Yield the per-line spans of each long base64 or hex value, including continuation lines."""
    position = 0
    while first_line := ENCODED_LINE.search(text, position):
        spans = [first_line.span()]
        position = first_line.end()
        while text[position - 1] != "=" and (line := NEXT_LINE.match(text, position)):
            spans.append(line.span(1))
            position = line.end()
            if len(line[1]) < len(first_line[0]):
                break
        yield spans


def _is_single_encoded_value(candidate: str, encoding: _Encoding) -> bool:
    """Check whether the candidate is a single encoded value.

    This rejects truncated keys in documentation, where the prose that follows would otherwise be
    decoded as the rest of the key.
    """
    fragments = _ENCODED_FRAGMENT.findall(candidate)
    if encoding is _HEX:
        return bool(from_hex("".join(fragments)))
    return sum(map(len, fragments)) >= MIN_FRAGMENT_DIGITS * len(fragments)
