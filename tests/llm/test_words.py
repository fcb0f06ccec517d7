"""Tests for word hashing, using direct tokenization and word comparison as the reference."""

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from stratafit.llm.words import hash_words

TEXT_FRAGMENTS = [
    "a",
    "b",
    "é",
    "\x00",
    "\x08",
    "\x0e",
    "\xa0",
    "abcdefg",
    "abcdefgh",
    *" \t\n\v\f\r",
]
TEXTS_STRATEGY = st.lists(
    st.none() | st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=60).map("".join)
)


@settings(deadline=None)
@given(TEXTS_STRATEGY)
def test_hashes_are_equal_iff_words_are_equal(texts):
    tokens = hash_words(pa.array(texts, pa.string()))
    words_per_text = [(text or "").encode().split() for text in texts]
    assert tokens.counts.tolist() == [*map(len, words_per_text)]
    pairs = set(zip(sum(words_per_text, []), tokens.hashes.tolist(), strict=True))
    assert len(pairs) == len(dict(pairs)) == len(set(tokens.hashes.tolist()))


def test_hash_depends_on_every_byte_and_word_length():
    pad_lengths = [(left, right) for left in range(20) for right in range(20)]
    words = {
        pad * left + char + pad * right
        for left, right in pad_lengths
        for pad in "a\0"
        for char in "ab\0"
    }
    assert len(set(hash_words(pa.array(words)).hashes.tolist())) == len(words)


@settings(deadline=None)
@given(TEXTS_STRATEGY)
def test_lag_is_distance_to_previous_occurrence_in_same_text(texts):
    expected = [
        words[:index][::-1].index(word) + 1 if word in words[:index] else 0
        for words in ((text or "").encode().split() for text in texts)
        for index, word in enumerate(words)
    ]
    assert hash_words(pa.array(texts, pa.string())).lags().tolist() == expected
