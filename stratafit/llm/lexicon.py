"""Match a weighted lexicon in a single pass over text normalized to remove obfuscation."""

import math
import re
import unicodedata
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field
from functools import cached_property

import ahocorasick

# Cyrillic, Greek and other lookalike characters, keyed by the Latin letter they resemble.
HOMOGLYPHS = {
    "a": "аАαΑɑ",
    "b": "ВΒьЬ",
    "c": "сСϲ",
    "d": "ԁđ",
    "e": "еЕΕε",
    "g": "ɡ",
    "h": "һНΗ",
    "i": "іІιΙı",
    "j": "јЈ",
    "k": "кКκΚ",
    "l": "ӏł",
    "m": "мМΜ",
    "n": "Νո",
    "o": "оОοΟøօ",
    "p": "рРρΡ",
    "q": "ԛ",
    "s": "ѕЅ",
    "t": "тТτΤ",
    "u": "υս",
    "v": "ν",
    "w": "ԝω",
    "x": "хХχΧ",
    "y": "уУΥ",
    "z": "Ζ",
}
# Leetspeak substitutions. "1" can mean "i" or "l", so both are tried during matching.
SUBSTITUTIONS = str.maketrans("0345789@$!", "oeastbgasi")
# A word with a digit, or with a symbol before a letter or digit. The ! in "idiot!" is punctuation.
_SUBSTITUTED_WORD = re.compile(r"(?<![\w@$!])[^\W\d]*+(?:[@$!]*+\w)++")
_SUBSTITUTE = re.compile(r"[\d@$!]")
_HOMOGLYPH_TO_LATIN = {
    glyph: latin for latin, glyphs in HOMOGLYPHS.items() for glyph in glyphs
}


class TextNormalizer:
    """Normalizes text to plain lowercase words separated by single spaces."""

    def __init__(self) -> None:
        self._characters = _LazyTranslationTable()

    def __call__(self, text: str | None) -> str:
        normalized = (text or "").translate(self._characters)
        if _SUBSTITUTE.search(normalized):
            normalized = re.sub(
                r"[@$!]", " ", _SUBSTITUTED_WORD.sub(_decode_leetspeak, normalized)
            )
        return " ".join(normalized.split())


@dataclass(frozen=True)
class Lexicon:
    """Weighted terms and the logistic curve that maps their density in a text to a score.

    Attributes:
        weights: Weight per word or phrase. A term ending in ``*`` matches any word with that prefix.
        exceptions: Allowlisted phrases, such as "trash can". Matches inside them are ignored.
        extra_words: Smoothing added to every text's word count, so that one match in a very short
            text does not outweigh many matches in a long one.
        intercept, slope: The score is the logistic function of ``intercept + slope * √density``.
    """

    weights: Mapping[str, float] = field(default_factory=dict)
    exceptions: tuple[str, ...] = ()
    extra_words: int = 100
    intercept: float = -4.0
    slope: float = 60.0

    def __getstate__(self) -> dict:
        return {name: getattr(self, name) for name in self.__dataclass_fields__}

    def score(self, normalized: str) -> float:
        """Return a score from 0 to 1 for text already normalized by ``TextNormalizer``."""
        logit = self.intercept + self.slope * math.sqrt(self.density(normalized))
        return (1 + math.tanh(logit / 2)) / 2

    def density(self, normalized: str) -> float:
        """Return the total weight of matched terms divided by the smoothed word count."""
        total_weight = math.fsum(weight for _, _, weight in self.matches(normalized))
        return max(total_weight, 0.0) / (normalized.count(" ") + 1 + self.extra_words)

    def matches(self, normalized: str) -> list[tuple[int, int, float]]:
        """Return ``(start, end, weight)`` for each leftmost-longest match outside an exception."""
        if not len(self._automaton):
            return []
        padded = f" {normalized} "
        variants = (
            [padded.replace("1", letter) for letter in "1il"]
            if "1" in normalized
            else [padded]
        )
        candidates = {
            (last_index + 1 - length, -length, weight is not None, weight)
            for variant in variants
            for last_index, (length, weight) in self._automaton.iter(variant)
        }
        accepted, match_end, exception_end = [], 0, 0
        for start, negated_length, is_term, weight in sorted(candidates):
            end = padded.index(" ", start - negated_length - 1) - 1
            if not is_term:
                exception_end = max(exception_end, end)
            elif start >= match_end and end > exception_end:
                accepted.append((start, end, weight))
                match_end = end
        return accepted

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        """The Aho-Corasick automaton. Keys are padded with spaces to match whole words only."""
        normalize = TextNormalizer()
        automaton = ahocorasick.Automaton()
        entries: Iterable = [
            *self.weights.items(),
            *dict.fromkeys(self.exceptions).items(),
        ]
        for term, weight in entries:
            if normalized := normalize(term):
                key = f" {normalized}" if term.endswith("*") else f" {normalized} "
                automaton.add_word(key, (len(key), weight))
        automaton.make_automaton()
        return automaton


class _LazyTranslationTable(dict):
    """A ``str.translate`` table that computes and caches each mapping on first lookup."""

    def __missing__(self, code_point: int) -> str:
        character = _HOMOGLYPH_TO_LATIN.get(chr(code_point), chr(code_point))
        decomposed = unicodedata.normalize(
            "NFKD", unicodedata.normalize("NFKD", character).casefold()
        )
        self[code_point] = "".join(map(self._plain, decomposed))
        return self[code_point]

    @staticmethod
    def _plain(character: str) -> str:
        """Strip accents and invisible characters, and replace punctuation with a space."""
        category = unicodedata.category(character)
        if category in ("Mn", "Me", "Cf"):
            return ""
        is_word_char = category[0] in "LMN" or character in "@$!"
        return _HOMOGLYPH_TO_LATIN.get(character, character) if is_word_char else " "


def _decode_leetspeak(word: re.Match) -> str:
    """Decode leetspeak in a word. Tokens without letters, such as numbers, are left unchanged."""
    return (
        word[0].translate(SUBSTITUTIONS) if any(map(str.isalpha, word[0])) else word[0]
    )
